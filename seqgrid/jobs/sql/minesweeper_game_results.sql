-- uses: minesweeper_games
SELECT board_id, outcome, revealed, mines_left, end_seq, seconds FROM minesweeper_games
