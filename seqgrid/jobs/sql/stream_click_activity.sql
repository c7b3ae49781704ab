-- uses: clicks, sized_boards
SELECT coalesce(b.game, 'unknown') AS game, date_trunc('hour', ts) AS hour_start, count(*) AS n_events,
    count(*) FILTER (button = 'right') AS n_flags,
    count(*) FILTER (r IS NULL OR c IS NULL OR b.game IS NOT NULL AND (r < 0 OR r >= height OR c < 0 OR c >= width))
        AS n_off_board
FROM clicks LEFT JOIN sized_boards b USING (board_id)
GROUP BY 1, 2
