WITH days AS (
    SELECT DISTINCT user_id, event_type, ts::DATE - DATE '2024-01-01' AS pos
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT user_id, event_type, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS length
FROM (SELECT *, pos - row_number() OVER (PARTITION BY user_id, event_type ORDER BY pos) AS island FROM days)
GROUP BY user_id, event_type, island
HAVING count(*) >= 4
