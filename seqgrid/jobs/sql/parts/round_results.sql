-- The result of every round of a visit.
-- uses: page/board_configs, page/boards, page/cell_events, page/mine_draws, all_games, mine_cells
SELECT board_id[1] AS visit_id, board_id[2] AS round_no, game,
    if(is_unknown, 'unknown', outcome) AS outcome, winner, if(is_unknown, NULL, steps) AS steps
FROM (
    SELECT *, game = 'minesweeper' AND NOT EXISTS (FROM mine_cells m WHERE m.board_id = g.board_id) AS is_unknown
    FROM all_games g
)
