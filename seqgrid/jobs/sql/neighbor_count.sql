-- uses: owned_cells, neighbor_steps
SELECT k.grid_id, k.r, k.c, k.label = 0 AS is_marked, count(*) FILTER (n.label = 0) AS n_neighbors
FROM (FROM owned_cells, neighbor_steps) k
LEFT JOIN owned_cells n ON n.grid_id = k.grid_id AND n.r = k.r + dr AND n.c = k.c + dc
GROUP BY ALL
