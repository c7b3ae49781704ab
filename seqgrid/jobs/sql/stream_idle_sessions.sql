-- uses: clicks
WITH marked AS (
    SELECT player_id, ts, ts > lag(ts) OVER (PARTITION BY player_id ORDER BY ts) + INTERVAL 30 MINUTE AS was_idle
    FROM clicks WHERE player_id IS NOT NULL
)
SELECT player_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events
FROM (SELECT *, count(*) FILTER (was_idle) OVER (PARTITION BY player_id ORDER BY ts) AS sitting FROM marked)
GROUP BY player_id, sitting
