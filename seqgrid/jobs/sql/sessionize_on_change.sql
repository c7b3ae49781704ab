-- uses: clicks, sized_boards
WITH marked AS (
    SELECT clicks.*, game, row_number() OVER along AS n, game IS DISTINCT FROM lag(game, 1, game) OVER along AS changes
    FROM clicks LEFT JOIN sized_boards USING (board_id)
    WINDOW along AS (PARTITION BY clicks.player_id ORDER BY ts, board_id, seq)
)
SELECT player_id, session_no, game, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS n_events, count(DISTINCT board_id) AS n_boards
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY player_id ORDER BY n) AS session_no FROM marked)
GROUP BY ALL
