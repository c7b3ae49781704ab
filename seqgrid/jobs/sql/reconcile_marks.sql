-- uses: hint_cells
SELECT board_id, r, c,
    if(marks.r IS NULL, if(is_mine, 'missed', 'clear'), if(is_mine, 'confirmed', 'false_mark')) AS verdict
FROM hint_cells
LEFT JOIN (SELECT DISTINCT board_id, r, c FROM cell_events WHERE button = 'right') marks USING (board_id, r, c)
