-- uses: two_seat_games, two_seat_moves
SELECT config_id, opening, step AS depth, count(*) AS n_boards,
    count(*) FILTER (winner = first_label) AS n_first, count(*) FILTER (winner <> first_label) AS n_second,
    count(*) FILTER (outcome = 'draw') AS n_draw, count(*) FILTER (outcome = 'open') AS n_open
FROM two_seat_games JOIN (
    SELECT board_id, step, string_agg(r || ':' || c, ' ') OVER (PARTITION BY board_id ORDER BY step) AS opening
    FROM two_seat_moves WHERE step <= 4
) USING (board_id)
GROUP BY ALL
