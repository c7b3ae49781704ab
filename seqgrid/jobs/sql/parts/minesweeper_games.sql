-- Every minesweeper board with its result, and its mines, revealed cells and flags as lists of offsets.
-- uses: sized_boards, board_clicks, mine_cells
WITH logs AS (
    SELECT board_id, list({seq: seq, ts: ts, button: button, cell: r * width + c} ORDER BY seq) AS presses
    FROM board_clicks WHERE button IN ('left', 'right')
    GROUP BY board_id
), layouts AS (
    SELECT board_id, list(r * width + c) AS offsets FROM mine_cells JOIN sized_boards USING (board_id) GROUP BY board_id
), played AS (
    SELECT *, coalesce(offsets, []) AS mines, unnest(list_reduce(
        coalesce(presses, []),
        lambda s, p: CASE
            WHEN s.outcome <> 'open' THEN s
            WHEN p.button = 'right' AND p.cell IN s.flags
                THEN struct_update(s, flags := list_filter(s.flags, lambda f: f <> p.cell))
            WHEN p.cell IN s.flags OR p.cell IN s.shown THEN s
            WHEN p.button = 'right'
                THEN if(len(s.flags) < mine_count, struct_update(s, flags := s.flags || [p.cell]), s)
            WHEN p.cell IN offsets THEN struct_update(s, outcome := 'loss', end_seq := p.seq)
            WHEN len(s.shown) + 1 < height * width - mine_count THEN struct_update(s, shown := s.shown || [p.cell])
            ELSE struct_update(s, shown := s.shown || [p.cell], outcome := 'win', end_seq := p.seq)
        END,
        {shown: []::BIGINT[], flags: []::BIGINT[], outcome: 'open', end_seq: NULL::BIGINT}
    ))
    FROM sized_boards LEFT JOIN logs USING (board_id) LEFT JOIN layouts USING (board_id)
    WHERE game = 'minesweeper'
), counted AS (
    SELECT *, list_filter(presses, lambda p: end_seq IS NULL OR p.seq <= end_seq) AS kept FROM played
)
SELECT *, len(shown) AS revealed, mine_count - len(flags) AS mines_left,
    greatest((epoch_us(kept[-1].ts) - epoch_us(list_filter(kept, lambda p: p.button = 'left')[1].ts))
        // 1000000, 0) AS seconds
FROM counted
