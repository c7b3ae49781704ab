-- uses: minesweeper_games
SELECT player_id, count(*) AS n_boards, sum(len(list_intersect(flags, mines)))::BIGINT AS n_confirmed,
    sum(len(flags))::BIGINT - n_confirmed AS n_false, sum(len(mines))::BIGINT - n_confirmed AS n_missed,
    n_confirmed / nullif(n_confirmed + n_false, 0) AS flag_precision,
    n_confirmed / nullif(n_confirmed + n_missed, 0) AS flag_recall
FROM minesweeper_games WHERE outcome <> 'open'
GROUP BY player_id
