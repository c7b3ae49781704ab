WITH numbered AS (
    SELECT *, row_number() OVER along AS n, count(*) FILTER (event_type = 'signup') OVER along AS session_no
    FROM (SELECT DISTINCT user_id, event_id, event_type, ts FROM events)
    WINDOW along AS (PARTITION BY user_id ORDER BY event_id, event_type NULLS FIRST, ts NULLS FIRST)
), kept AS (
    SELECT * FROM numbered
    QUALIFY n <= coalesce(min(n) FILTER (event_type IN ('purchase', 'error'))
        OVER (PARTITION BY user_id, session_no), n)
)
SELECT user_id, session_no,
    coalesce((max(epoch_us(ts)) - min(epoch_us(ts)) FILTER (event_type IN ('click', 'purchase', 'error')))
        // 1000000, 0) AS seconds
FROM kept
GROUP BY ALL
