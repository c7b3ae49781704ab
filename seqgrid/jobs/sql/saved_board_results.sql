-- uses: saved_cells, save_statuses, axes
WITH wanted AS (
    SELECT *, unnest(range(run_length)) AS n FROM saved_cells JOIN board_configs USING (config_id), axes
), full_lines AS (
    SELECT DISTINCT head.save_id, head.label
    FROM wanted head JOIN saved_cells member ON member.save_id = head.save_id AND member.label = head.label
        AND member.r = head.r + n * dr AND member.c = head.c + n * dc
    GROUP BY head.save_id, head.label, head.r, head.c, axis, run_length
    HAVING count(*) = run_length
)
SELECT save_id, game,
    CASE WHEN bool_or(label = counters.turn) THEN 'impossible' WHEN count(label) > 0 THEN 'win'
        WHEN bool_or(pieces = height * width) THEN 'draw' ELSE 'open' END AS outcome,
    CASE WHEN outcome = 'win' THEN max(label) END AS winner
FROM saved_boards JOIN save_statuses USING (save_id) JOIN board_configs USING (config_id)
LEFT JOIN full_lines USING (save_id)
WHERE status = 'ok'
GROUP BY save_id, game
