-- The distinct cells that hide a mine.
-- uses: sized_boards
SELECT DISTINCT board_id, cell_offset // width AS r, cell_offset % width AS c
FROM mine_draws JOIN sized_boards USING (board_id)
WHERE cell_offset BETWEEN 0 AND height * width - 1
