-- Every minesweeper cell with the number of mines around it.
-- uses: board_cells, mine_cells, neighbor_steps
SELECT board_id, r, c, mine_cells.r IS NOT NULL AS is_mine, coalesce(n, 0) AS n_neighbors
FROM board_cells
LEFT JOIN mine_cells USING (board_id, r, c)
LEFT JOIN (
    SELECT board_id, m.r + dr AS r, m.c + dc AS c, count(*) AS n FROM mine_cells m, neighbor_steps GROUP BY 1, 2, 3
) USING (board_id, r, c)
WHERE game = 'minesweeper'
