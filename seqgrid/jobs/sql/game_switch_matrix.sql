-- uses: round_results
SELECT game, outcome, next_game, count(*) AS n_rounds,
    count(*) / sum(count(*)) OVER (PARTITION BY game, outcome) AS share
FROM (SELECT *, lead(game, 1, 'exit') OVER (PARTITION BY visit_id ORDER BY round_no) AS next_game FROM round_results)
GROUP BY game, outcome, next_game
