SELECT * REPLACE (
    if(EXISTS (FROM grid_masks m WHERE m.grid_id = k.grid_id AND m.r = k.r AND m.c = k.c), -1, label) AS label
)
FROM grid_claims k
