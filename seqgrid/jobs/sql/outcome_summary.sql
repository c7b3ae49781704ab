-- uses: all_games
SELECT CASE grouping(game, config_id) WHEN 0 THEN 'config' WHEN 1 THEN 'game' ELSE 'all' END AS scope, game, config_id,
    count(*) AS n_boards, count(*) FILTER (outcome = 'win') AS n_win, count(*) FILTER (outcome = 'draw') AS n_draw,
    count(*) FILTER (outcome = 'loss') AS n_loss, count(*) FILTER (outcome = 'open') AS n_open,
    avg(steps) FILTER (outcome <> 'open') AS avg_steps, avg((winner = first_label)::INT) AS first_seat_share
FROM all_games
GROUP BY ROLLUP (game, config_id)
