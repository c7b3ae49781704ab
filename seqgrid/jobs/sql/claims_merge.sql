WITH loads AS (
    SELECT grid_id, r, c, date_trunc('week', received_at) AS week,
        min(seq) AS first_seq, arg_min(label, seq) AS first_label, count(DISTINCT seq) AS n
    FROM grid_claims
    WHERE r IS NOT NULL AND c IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, first_seq < min(first_seq)
        OVER (PARTITION BY grid_id, r, c ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS replaces
    FROM loads
)
SELECT grid_id, r, c, min(first_seq) AS seq, arg_min(first_label, first_seq) AS label,
    sum(n)::BIGINT AS n_claims, count(*) FILTER (replaces) AS n_replaced
FROM compared
GROUP BY ALL
