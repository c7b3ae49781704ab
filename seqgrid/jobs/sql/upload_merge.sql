-- uses: uploaded_actions
SELECT DISTINCT visit_id, seq, 'page' AS origin, player_id, ts, kind, tab, r, c FROM page_actions
UNION ALL
SELECT visit_id, seq, 'upload', player_id, ts, kind, tab, r, c
FROM uploaded_actions ANTI JOIN page_actions USING (visit_id, seq)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY visit_id, seq ORDER BY received_at, upload_id, pos) = 1
