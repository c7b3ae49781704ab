-- Every user session with its outcome under a budget of three steps.
WITH numbered AS (
    SELECT *, count(*) FILTER (event_type = 'signup')
        OVER (PARTITION BY user_id ORDER BY event_id, event_type NULLS FIRST) AS session_no
    FROM (SELECT DISTINCT user_id, event_id, event_type FROM events)
), stepped AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'signup')
        OVER (PARTITION BY user_id, session_no ORDER BY event_id, event_type NULLS FIRST) AS step
    FROM numbered
)
SELECT user_id, session_no,
    CASE arg_min(event_type, step) FILTER (event_type IN ('purchase', 'error'))
        WHEN 'purchase' THEN 'success' WHEN 'error' THEN 'failure'
            ELSE if(max(step) = 3, 'exhausted', 'open') END AS outcome,
    coalesce(min(step) FILTER (event_type IN ('purchase', 'error')), max(step)) AS steps
FROM stepped WHERE step <= 3
GROUP BY user_id, session_no
