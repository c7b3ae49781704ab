-- One row per uploaded action or unreadable body.
WITH bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.actions') END AS actions
        FROM offline_uploads
), elements AS (
    SELECT *, unnest(json_extract(actions, '$[*]')) AS a, unnest(range(json_array_length(actions)::BIGINT)) AS pos
    FROM bodies WHERE json_type(actions) = 'ARRAY'
), fields AS (
    SELECT *,
        list_transform(['seq', 't', 'r', 'c'],
            lambda f: CASE WHEN json_type(a, '$.' || f) LIKE '%BIGINT' THEN TRY_CAST(a ->> f AS BIGINT) END) AS numbers,
        lower(trim(a ->> 'kind', ' ')) AS kind
    FROM elements
), judged AS (
    SELECT *, coalesce(numbers[1] IS NOT NULL AND numbers[2] BETWEEN 0 AND 253402300799999
        AND kind IN ('left', 'right', 'load', 'tab', 'restart', 'blur', 'focus'), false) AS is_ok
    FROM fields
)
SELECT upload_id, pos, visit_id, player_id, received_at, 'ok' AS status,
    numbers[1] AS seq, epoch_ms(numbers[2]) AS ts, kind,
    CASE WHEN json_type(a, '$.tab') = 'VARCHAR' THEN a ->> 'tab' END AS tab, numbers[3] AS r, numbers[4] AS c
FROM judged WHERE is_ok
UNION ALL BY NAME
SELECT upload_id, pos, visit_id, 'bad_action' AS status FROM judged WHERE NOT is_ok
UNION ALL BY NAME
SELECT upload_id, -1 AS pos, visit_id, 'bad_body' AS status FROM bodies WHERE json_type(actions) IS DISTINCT
    FROM 'ARRAY'
