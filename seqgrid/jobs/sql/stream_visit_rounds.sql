-- uses: page_rounds
SELECT visit_id, round_no, game, lead(opened_by) OVER (PARTITION BY visit_id ORDER BY round_no) AS closed_by,
    first_seq, last_seq, n_actions
FROM page_rounds
QUALIFY closed_by IS NOT NULL
