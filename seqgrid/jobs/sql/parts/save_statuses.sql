-- The first rule that each save breaks, and its number of pieces.
-- uses: saved_cells
WITH pieces AS (
    SELECT k.save_id, list(k.label) AS labels, bool_or(below.r IS NOT NULL AND below.label IS NULL) AS floats
    FROM saved_cells k LEFT JOIN saved_cells below ON below.save_id = k.save_id AND below.r = k.r + 1 AND below.c = k.c
    WHERE k.label IS NOT NULL
    GROUP BY ALL
), saves AS (
    SELECT DISTINCT *, coalesce(len(labels), 0) AS n, (game = 'gravity')::BIGINT AS first_label
    FROM saved_boards LEFT JOIN board_configs USING (config_id) LEFT JOIN pieces USING (save_id)
)
SELECT save_id,
    CASE WHEN game IS NULL OR game = 'minesweeper' THEN 'bad_config'
        WHEN matrix IS NULL OR len(matrix) <> height
            OR len(list_filter(matrix, lambda cells: len(cells) = width)) <> height THEN 'bad_shape'
        WHEN list_min(labels) < first_label OR list_max(labels) > first_label + 1 THEN 'bad_label'
        WHEN game = 'gravity' AND floats THEN 'floating'
        WHEN 2 * len(list_filter(labels, lambda label: label = first_label)) - n NOT IN (0, 1) THEN 'bad_balance'
        WHEN (counters.steps = n AND counters.turn = first_label + n % 2) IS NOT TRUE THEN 'bad_counters'
        ELSE 'ok' END AS status,
    n AS pieces
FROM saves
