-- Every element of every distinct stored position.
SELECT save_id, config_id, r, unnest(range(len(cells))) AS c, unnest(cells) AS label
FROM (
    SELECT save_id, config_id, unnest(range(len(matrix))) AS r, unnest(matrix) AS cells
    FROM (SELECT DISTINCT * FROM saved_boards)
)
