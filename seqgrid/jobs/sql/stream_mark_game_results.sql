-- uses: two_seat_games
SELECT board_id, game, outcome, winner, steps, end_seq FROM two_seat_games WHERE outcome <> 'open'
