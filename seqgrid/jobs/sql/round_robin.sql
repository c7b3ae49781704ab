-- uses: owned_cells
SELECT grid_id, seq, row_number() OVER (PARTITION BY grid_id ORDER BY seq) AS step, (step - 1) % 2 AS slot
FROM owned_cells
