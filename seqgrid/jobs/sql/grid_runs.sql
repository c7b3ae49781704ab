-- uses: owned_runs
SELECT grid_id, axis, line, label, start_pos, end_pos, length FROM owned_runs WHERE length >= 4
