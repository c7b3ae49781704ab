-- The steps from a cell to its eight neighbours.
SELECT * FROM (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)) AS steps(dr, dc)
