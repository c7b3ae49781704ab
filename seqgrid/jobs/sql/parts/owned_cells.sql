-- The earliest valid claim of every grid cell.
SELECT grid_id, r, c, seq, label, player_id, received_at
FROM grid_claims
WHERE r IS NOT NULL AND c IS NOT NULL AND label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id, r, c ORDER BY seq) = 1
