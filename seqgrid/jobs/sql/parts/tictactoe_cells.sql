-- Every cell of every tictactoe board after each number of moves, as '0', '1' or '.'.
-- uses: two_seat_games, two_seat_moves, board_cells
SELECT board_id, g.config_id, outcome, winner, steps, pieces, k.r, k.c,
    CASE WHEN m.step <= pieces THEN m.label::VARCHAR ELSE '.' END AS mark
FROM (SELECT *, unnest(range(steps + 1)) AS pieces FROM two_seat_games WHERE game = 'tictactoe') g
JOIN board_cells k USING (board_id)
LEFT JOIN two_seat_moves m USING (board_id, r, c)
