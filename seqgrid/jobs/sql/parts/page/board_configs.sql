-- The page's own boards, in place of the stored configurations.
SELECT game AS config_id, * FROM (
    VALUES ('gravity', 8, 10, 4, 0), ('tictactoe', 3, 3, 3, 0), ('minesweeper', 9, 9, 0, 10)
) AS sizes(game, height, width, run_length, mine_count)
