-- The distinct clicks that land on a cell of their board.
-- uses: clicks, sized_boards
SELECT clicks.*, config_id, game, height, width, mine_count
FROM clicks JOIN sized_boards USING (board_id)
WHERE r BETWEEN 0 AND height - 1 AND c BETWEEN 0 AND width - 1
