-- uses: board_cells, two_seat_games, two_seat_moves
SELECT board_id, game, list(cells ORDER BY r) AS matrix, steps, first_label + steps % 2 AS turn
FROM two_seat_games JOIN (
    SELECT board_id, r, list(label ORDER BY c) AS cells
    FROM board_cells LEFT JOIN two_seat_moves USING (board_id, r, c)
    GROUP BY ALL
) USING (board_id)
GROUP BY ALL
