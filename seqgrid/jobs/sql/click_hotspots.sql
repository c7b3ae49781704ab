-- uses: board_clicks, neighbor_steps
WITH heat AS (
    SELECT config_id, r, c, count(seq) AS n_clicks,
        count(seq) * count(*) OVER (PARTITION BY config_id) > sum(count(seq)) OVER (PARTITION BY config_id) AS is_hot
    FROM (SELECT config_id, r, unnest(range(width)) AS c FROM (SELECT *, unnest(range(height)) AS r FROM board_configs))
    LEFT JOIN (FROM board_clicks WHERE button = 'left') USING (config_id, r, c)
    GROUP BY config_id, r, c
)
SELECT k.config_id, k.r, k.c, k.n_clicks, k.is_hot, count(*) FILTER (n.is_hot) AS n_hot_neighbors
FROM (FROM heat, neighbor_steps) k
LEFT JOIN heat n ON n.config_id = k.config_id AND n.r = k.r + dr AND n.c = k.c + dc
GROUP BY ALL
