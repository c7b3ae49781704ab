-- uses: mine_cells
SELECT board_id, seq, r, c, mine_cells.r IS NOT NULL AS is_member
FROM cell_events LEFT JOIN mine_cells USING (board_id, r, c)
