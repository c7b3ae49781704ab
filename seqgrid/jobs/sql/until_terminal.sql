SELECT *
FROM (SELECT DISTINCT visit_id, seq, ts, kind, r, c, kind IS NOT DISTINCT FROM 'restart' AS is_terminal
    FROM page_actions)
QUALIFY seq <= coalesce(min(seq) FILTER (is_terminal) OVER (PARTITION BY visit_id), seq)
