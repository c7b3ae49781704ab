-- Every cell of every board.
-- uses: sized_boards
SELECT *, unnest(range(width)) AS c
FROM (SELECT *, unnest(range(height)) AS r FROM sized_boards)
