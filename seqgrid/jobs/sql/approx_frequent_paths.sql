-- uses: board_clicks
WITH paths AS (
    SELECT game, lag(r) OVER along - lag(r, 2) OVER along AS dr1, lag(c) OVER along - lag(c, 2) OVER along AS dc1,
        r - lag(r) OVER along AS dr2, c - lag(c) OVER along AS dc2
    FROM board_clicks WHERE button = 'left'
    WINDOW along AS (PARTITION BY board_id ORDER BY seq)
)
SELECT game, dr1, dc1, dr2, dc2, (sum(count(*)) OVER (PARTITION BY game))::BIGINT AS n_paths, count(*) AS n_estimate
FROM paths WHERE dr1 IS NOT NULL
GROUP BY game, dr1, dc1, dr2, dc2
QUALIFY n_estimate * 200 >= n_paths
