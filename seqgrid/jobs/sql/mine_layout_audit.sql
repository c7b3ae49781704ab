-- uses: sized_boards
WITH counted AS (
    SELECT board_id, mine_count,
        count(*) FILTER (cell_offset BETWEEN 0 AND height * width - 1) AS n_mines,
        count(copies) - n_mines AS n_unusable,
        coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats
    FROM sized_boards LEFT JOIN (SELECT *, count(*) AS copies FROM mine_draws GROUP BY ALL) USING (board_id)
    WHERE game = 'minesweeper'
    GROUP BY board_id, mine_count
)
SELECT board_id, CASE sign(n_mines - mine_count) WHEN -1 THEN 'too_few' WHEN 1 THEN 'too_many' ELSE 'ok' END AS status,
    * EXCLUDE (board_id)
FROM counted
