-- uses: clicks, minesweeper_games
WITH best AS (
    SELECT * FROM minesweeper_games
    ANTI JOIN (FROM clicks QUALIFY ts < lag(ts) OVER (PARTITION BY board_id ORDER BY seq)) USING (board_id)
    WHERE outcome = 'win' AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY config_id, player_id ORDER BY seconds, opened_at, board_id) = 1
)
SELECT config_id, row_number() OVER (PARTITION BY config_id ORDER BY seconds, opened_at, board_id) AS place,
    player_id, handle, board_id, seconds
FROM best LEFT JOIN players USING (player_id)
QUALIFY place <= 10
