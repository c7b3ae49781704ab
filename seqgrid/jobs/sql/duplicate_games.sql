-- uses: two_seat_games, two_seat_moves
WITH courses AS (
    SELECT board_id, config_id, opened_at, steps,
        least(list([r, c] ORDER BY step), list([r, width - 1 - c] ORDER BY step)) AS course
    FROM two_seat_games JOIN two_seat_moves USING (board_id)
    WHERE outcome <> 'open'
    GROUP BY ALL
)
SELECT board_id, first_value(board_id) OVER (alike ORDER BY opened_at, board_id) AS first_board_id,
    count(*) OVER alike AS group_size, steps
FROM courses
WINDOW alike AS (PARTITION BY config_id, course)
QUALIFY group_size > 1
