-- uses: two_seat_games
SELECT board_id, outcome, winner, steps, end_seq FROM two_seat_games WHERE game = 'gravity'
