-- uses: tictactoe_cells
WITH reached AS (
    SELECT board_id, config_id, outcome, winner, pieces, least(
        string_agg(mark, '' ORDER BY r, c), string_agg(mark, '' ORDER BY r, c DESC),
        string_agg(mark, '' ORDER BY r DESC, c), string_agg(mark, '' ORDER BY r DESC, c DESC),
        string_agg(mark, '' ORDER BY c, r), string_agg(mark, '' ORDER BY c, r DESC),
        string_agg(mark, '' ORDER BY c DESC, r), string_agg(mark, '' ORDER BY c DESC, r DESC)
    ) AS "position"
    FROM tictactoe_cells WHERE pieces > 0
    GROUP BY ALL
)
SELECT config_id, "position", pieces, count(*) AS n_boards,
    count(*) FILTER (winner = 0) AS n_first, count(*) FILTER (winner = 1) AS n_second,
    count(*) FILTER (outcome = 'draw') AS n_draw, count(*) FILTER (outcome = 'open') AS n_open
FROM reached
GROUP BY ALL
