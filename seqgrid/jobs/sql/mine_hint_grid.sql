-- uses: hint_cells
SELECT * FROM hint_cells
