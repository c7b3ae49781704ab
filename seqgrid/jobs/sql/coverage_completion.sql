-- uses: sized_boards, board_clicks, mine_cells
WITH covered AS (
    SELECT board_id, min(seq) AS seq
    FROM board_clicks ANTI JOIN mine_cells USING (board_id, r, c)
    WHERE button = 'left'
    GROUP BY board_id, r, c
)
SELECT board_id, height * width - mine_count AS target, count(seq) AS n_distinct,
    list(seq ORDER BY seq)[target] AS completed_seq
FROM sized_boards LEFT JOIN covered USING (board_id)
WHERE game = 'minesweeper'
GROUP BY board_id, target
