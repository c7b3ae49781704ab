-- uses: saved_cells, axes
SELECT save_id, axis, CASE axis WHEN 'row' THEN r WHEN 'col' THEN c WHEN 'diag' THEN r - c ELSE r + c END AS line, label
FROM saved_cells JOIN board_configs USING (config_id), axes
WHERE game = 'tictactoe' AND r < height AND c < height AND label IS NOT NULL
GROUP BY save_id, axis, line, label, height
HAVING count(*) = height
