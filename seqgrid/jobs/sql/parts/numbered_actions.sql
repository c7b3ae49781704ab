-- The distinct page actions with their round and its game.
WITH chosen AS (
    SELECT *, coalesce(
        last_value(CASE WHEN kind = 'tab' AND tab IN ('gravity', 'tictactoe', 'minesweeper') THEN tab END IGNORE NULLS)
            OVER (PARTITION BY visit_id ORDER BY seq), 'gravity') AS game
    FROM (SELECT DISTINCT * FROM page_actions)
), marked AS (
    SELECT *, kind IS NOT DISTINCT FROM 'restart'
        OR game <> lag(game, 1, 'gravity') OVER (PARTITION BY visit_id ORDER BY seq) AS opens_round
    FROM chosen
)
SELECT *, count(*) FILTER (opens_round) OVER (PARTITION BY visit_id ORDER BY seq) AS round_no FROM marked
