-- What became of every click on a two-seat board.
-- uses: clicks, two_seat_games, two_seat_moves
SELECT board_id, k.seq, r, c,
    CASE WHEN (button = 'left' AND r BETWEEN 0 AND height - 1 AND c BETWEEN 0 AND width - 1) IS NOT TRUE THEN 'invalid'
        WHEN k.seq > end_seq THEN 'after_end'
        WHEN m.seq < k.seq THEN 'occupied'
        WHEN m.seq = k.seq THEN 'accepted'
        ELSE 'unsupported' END AS verdict,
    if(m.seq = k.seq, m.step, NULL) AS step, if(m.seq = k.seq, m.label, NULL) AS label
FROM clicks k JOIN two_seat_games USING (board_id) LEFT JOIN two_seat_moves m USING (board_id, r, c)
