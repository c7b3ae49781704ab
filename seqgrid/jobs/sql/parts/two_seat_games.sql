-- Every gravity and tictactoe board with its result.
-- uses: sized_boards, two_seat_moves
SELECT sized_boards.*, winner, coalesce(n_moves, 0) AS steps,
    CASE WHEN winner IS NOT NULL THEN 'win' WHEN n_moves = height * width THEN 'draw' ELSE 'open' END AS outcome,
    CASE WHEN outcome <> 'open' THEN last_seq END AS end_seq
FROM sized_boards LEFT JOIN (
    SELECT board_id, max(label) FILTER (wins) AS winner, count(*) AS n_moves, max(seq) AS last_seq
    FROM two_seat_moves GROUP BY board_id
) USING (board_id)
WHERE game <> 'minesweeper'
