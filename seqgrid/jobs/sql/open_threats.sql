-- uses: owned_cells, owned_runs
WITH would_be AS (
    SELECT grid_id, run.r + n * dr AS r, run.c + n * dc AS c, label, axis, 1 + sum(length) AS run_length
    FROM (SELECT *, unnest([-1, length]) AS n FROM owned_runs) run
    GROUP BY 1, 2, 3, 4, 5
)
SELECT grid_id, r, c, label, count(*) AS n_axes, max(run_length)::BIGINT AS longest
FROM would_be ANTI JOIN owned_cells USING (grid_id, r, c)
WHERE run_length >= 4
GROUP BY ALL
