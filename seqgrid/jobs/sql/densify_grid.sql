-- uses: board_cells, clicks
SELECT board_id, r, c, count(seq) AS n_clicks
FROM board_cells LEFT JOIN clicks USING (board_id, r, c)
GROUP BY ALL
