WITH attempts AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week,
        min(event_id) FILTER (event_type = 'signup') AS signup_seq,
        list(event_id) FILTER (event_type = 'view') AS views,
        list(event_id) FILTER (event_type = 'click') AS clicks,
        list(event_id) FILTER (event_type = 'purchase') AS purchases
    FROM events WHERE ts IS NOT NULL
    GROUP BY ALL
),
viewed AS (SELECT *, list_min(list_filter(views, lambda id: id > signup_seq)) AS view_seq FROM attempts),
clicked AS (SELECT *, list_min(list_filter(clicks, lambda id: id > view_seq)) AS click_seq FROM viewed),
bought AS (SELECT *, list_min(list_filter(purchases, lambda id: id > click_seq)) AS purchase_seq FROM clicked)
SELECT user_id, week, list_count([signup_seq, view_seq, click_seq, purchase_seq]) AS depth,
    signup_seq, view_seq, click_seq, purchase_seq
FROM bought
