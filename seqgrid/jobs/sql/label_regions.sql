-- uses: owned_cells, neighbor_steps
WITH RECURSIVE touching AS (
    SELECT k.grid_id, k.seq AS a, n.seq AS b
    FROM (FROM owned_cells, neighbor_steps) k
    JOIN owned_cells n ON n.grid_id = k.grid_id AND n.label = k.label AND n.r = k.r + dr AND n.c = k.c + dc
), reached AS (
    SELECT grid_id, seq, seq AS origin FROM owned_cells
    UNION
    SELECT t.grid_id, b, origin FROM reached JOIN touching t ON t.grid_id = reached.grid_id AND a = seq WHERE origin < b
)
SELECT grid_id, first_seq, label, count(*) AS n_cells,
    min(r) AS min_r, max(r) AS max_r, min(c) AS min_c, max(c) AS max_c
FROM owned_cells JOIN (SELECT grid_id, seq, min(origin) AS first_seq FROM reached GROUP BY ALL) USING (grid_id, seq)
GROUP BY ALL
