-- uses: uploaded_actions
SELECT upload_id, pos, visit_id, status, seq, ts, kind, tab, r, c FROM uploaded_actions
