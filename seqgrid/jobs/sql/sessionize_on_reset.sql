SELECT visit_id, seq, player_id,
    count(*) FILTER (kind IN ('load', 'restart')) OVER (PARTITION BY player_id ORDER BY ts, visit_id, seq) AS session_no
FROM (SELECT DISTINCT * FROM page_actions)
