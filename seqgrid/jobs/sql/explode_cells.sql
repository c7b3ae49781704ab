-- uses: saved_cells
SELECT save_id, r, c, label FROM saved_cells
