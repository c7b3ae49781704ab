-- One step along each kind of line.
SELECT * FROM (VALUES ('row', 0, 1), ('col', 1, 0), ('diag', 1, 1), ('anti', 1, -1)) AS axes(axis, dr, dc)
