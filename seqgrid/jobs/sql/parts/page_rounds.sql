-- One row per round of a visit.
-- uses: numbered_actions
SELECT visit_id, round_no, game, coalesce(max(kind) FILTER (opens_round), 'start') AS opened_by,
    min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_actions,
        count(*) FILTER (kind IN ('left', 'right')) AS n_clicks
FROM numbered_actions
GROUP BY visit_id, round_no, game
