-- uses: owned_cells
SELECT * EXCLUDE (received_at) FROM owned_cells
