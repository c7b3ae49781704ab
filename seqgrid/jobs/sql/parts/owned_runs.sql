-- The maximal runs of one label on the grids, of any length, with their first cell.
-- uses: owned_cells, axes
WITH placed AS (
    SELECT *,
        CASE axis WHEN 'row' THEN r WHEN 'col' THEN c WHEN 'diag' THEN r - c ELSE r + c END AS line,
        CASE axis WHEN 'row' THEN c ELSE r END AS pos
    FROM owned_cells, axes
), islands AS (
    SELECT *, pos - row_number() OVER (PARTITION BY grid_id, axis, line, label ORDER BY pos) AS island FROM placed
)
SELECT grid_id, axis, line, label, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS length,
    arg_min(r, pos) AS r, arg_min(c, pos) AS c, dr, dc
FROM islands
GROUP BY grid_id, axis, line, label, island, dr, dc
