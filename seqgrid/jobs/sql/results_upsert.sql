-- uses: all_games
SELECT board_id, game, outcome, winner, steps, last_load
FROM all_games
JOIN (SELECT board_id, date_trunc('week', max(received_at))::DATE AS last_load FROM cell_events GROUP BY ALL)
    USING (board_id)
