-- uses: clicks
SELECT button, hours // 24 AS r, hours % 24 AS c, count(*) AS n_events, count(DISTINCT board_id) AS n_boards
FROM (SELECT button, board_id, date_diff('hour', TIMESTAMP '2025-03-03', ts) AS hours
    FROM clicks WHERE ts >= '2025-03-03')
GROUP BY ALL
