-- uses: hint_cells, sized_boards
WITH complete AS (
    SELECT * FROM hint_cells JOIN sized_boards USING (board_id)
    QUALIFY count(*) FILTER (is_mine) OVER (PARTITION BY board_id) = mine_count
)
SELECT config_id, r, c, count(*) AS n_boards, count(*) FILTER (is_mine) AS n_mines,
    n_boards * mine_count / (height * width) AS expected,
    (n_mines - expected) / nullif(sqrt(expected * (1 - mine_count / (height * width))), 0) AS z
FROM complete
GROUP BY config_id, r, c, height, width, mine_count
