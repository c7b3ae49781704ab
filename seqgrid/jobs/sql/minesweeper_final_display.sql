-- uses: hint_cells, minesweeper_games
SELECT board_id, r, c,
    CASE WHEN is_shown THEN 'revealed'
        WHEN outcome = 'win' AND is_mine THEN 'flag'
        WHEN outcome = 'loss' AND is_mine AND NOT is_flagged THEN 'mine'
        WHEN outcome = 'loss' AND is_flagged AND NOT is_mine THEN 'wrong_flag'
        WHEN is_flagged THEN 'flag'
        ELSE 'covered' END AS status,
    if(is_shown, n_neighbors, NULL) AS n_neighbors
FROM (
    SELECT *, list_contains(shown, r * width + c) AS is_shown, list_contains(flags, r * width + c) AS is_flagged
    FROM hint_cells JOIN minesweeper_games USING (board_id)
)
