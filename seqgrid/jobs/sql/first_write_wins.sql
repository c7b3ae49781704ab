-- uses: owned_cells
SELECT * FROM owned_cells
