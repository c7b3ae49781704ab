-- uses: clicks
WITH marked AS (
    SELECT *, button = lag(button) OVER along AND r = lag(r) OVER along AND c = lag(c) OVER along
        AND epoch_us(ts) - lag(epoch_us(ts)) OVER along BETWEEN 0 AND 1000000 AS continues
    FROM clicks
    WINDOW along AS (PARTITION BY board_id ORDER BY seq)
)
SELECT board_id, min(seq) AS start_seq, max(seq) AS end_seq, button, r, c, count(*) AS n_clicks
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE)
    OVER (PARTITION BY board_id ORDER BY seq) AS chain_no FROM marked)
GROUP BY board_id, chain_no, button, r, c
HAVING count(*) >= 3
