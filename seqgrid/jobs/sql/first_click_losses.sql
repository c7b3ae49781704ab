-- uses: minesweeper_games
SELECT config_id, count(*) AS n_started, count(*) FILTER (outcome = 'loss' AND revealed = 0) AS n_lost,
    n_lost / n_started AS loss_rate, mine_count / (height * width) AS expected_rate
FROM minesweeper_games WHERE revealed > 0 OR outcome = 'loss'
GROUP BY config_id, expected_rate
