SELECT event_id, user_id, ts
FROM events
WINDOW so_far AS (PARTITION BY user_id ORDER BY event_id RANGE UNBOUNDED PRECEDING)
QUALIFY event_type = 'click' AND (
    max(event_id) FILTER (event_type = 'error') OVER so_far IS NULL
    OR max(event_id) FILTER (event_type = 'signup') OVER so_far
        > max(event_id) FILTER (event_type = 'error') OVER so_far
)
