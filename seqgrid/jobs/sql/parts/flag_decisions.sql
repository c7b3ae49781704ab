-- The decision on every flag request, made one request after the other.
-- uses: board_clicks
WITH RECURSIVE requests AS (
    SELECT *, r * width + c AS cell, row_number() OVER (PARTITION BY board_id ORDER BY seq) AS n
    FROM board_clicks WHERE game = 'minesweeper' AND button = 'right'
), states AS (
    SELECT DISTINCT board_id, 0::BIGINT AS n, []::BIGINT[] AS held, '' AS action FROM requests
    UNION ALL
    SELECT q.board_id, q.n,
        CASE WHEN list_contains(held, cell) THEN list_filter(held, lambda other: other <> cell)
            WHEN len(held) < mine_count THEN list_append(held, cell) ELSE held END,
        CASE WHEN list_contains(held, cell) THEN 'off' WHEN len(held) < mine_count THEN 'on' ELSE 'rejected' END
    FROM states s JOIN requests q ON q.board_id = s.board_id AND q.n = s.n + 1
)
SELECT board_id, seq, r, c, action, len(held) AS active, mine_count - len(held) AS remaining
FROM states JOIN requests USING (board_id, n)
