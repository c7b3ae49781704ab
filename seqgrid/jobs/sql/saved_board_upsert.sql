SELECT player_id, slot_name, save_id, config_id, saved_at, matrix, count(*) OVER slot AS n_saves
FROM (SELECT DISTINCT * FROM saved_boards WHERE player_id IS NOT NULL)
WINDOW slot AS (PARTITION BY player_id, slot_name)
QUALIFY row_number() OVER (slot ORDER BY saved_at DESC, save_id DESC) = 1
