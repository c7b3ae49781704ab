-- Every board that has a game, with its result.
-- uses: two_seat_games, minesweeper_games
SELECT board_id, config_id, player_id, opened_at, game, outcome, winner, steps, end_seq, first_label FROM two_seat_games
UNION ALL
SELECT board_id, config_id, player_id, opened_at, game, outcome, NULL, revealed, end_seq, NULL FROM minesweeper_games
