WITH compared AS (
    SELECT board_id, seq, copies,
        seq - greatest(lag(seq) OVER along, 0) - 1 AS gap,
        received_at > min(received_at) OVER (along ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_late,
        ts < lag(ts) OVER along AS is_clock_back
    FROM (SELECT board_id, seq, ts, received_at, count(*) AS copies FROM cell_events GROUP BY ALL)
    WINDOW along AS (PARTITION BY board_id ORDER BY seq)
)
SELECT board_id, count(*) AS n_events, sum(copies - 1)::BIGINT AS n_repeats,
    greatest(max(seq), 0) - count(*) FILTER (seq >= 1) AS n_missing, greatest(max(gap), 0) AS longest_gap,
    count(*) FILTER (is_late) AS n_late, count(*) FILTER (is_clock_back) AS n_clock_back
FROM compared
GROUP BY board_id
