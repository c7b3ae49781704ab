SELECT received_at::DATE AS day,
    CASE WHEN boards.board_id IS NULL THEN 'unknown_board'
        WHEN game IS NULL THEN 'unknown_config'
        WHEN button IS NULL OR button NOT IN ('left', 'right') THEN 'bad_button'
        WHEN r IS NULL OR c IS NULL THEN 'no_cell'
        WHEN r < 0 OR r >= height OR c < 0 OR c >= width THEN 'off_board'
        ELSE 'ok' END AS status,
    count(DISTINCT (board_id, seq)) AS n_events,
    count(*) - count(DISTINCT (board_id, seq)) AS n_repeats,
    count(DISTINCT board_id) AS n_boards
FROM cell_events LEFT JOIN boards USING (board_id) LEFT JOIN board_configs USING (config_id)
GROUP BY 1, 2
