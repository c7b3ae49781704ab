-- The moves of gravity and tictactoe boards, up to the winning one.
-- uses: board_clicks, sized_boards, axes
WITH RECURSIVE placed AS (
    SELECT board_id, r, c, min(seq) AS seq
    FROM board_clicks
    WHERE button = 'left' AND (game = 'tictactoe' OR game = 'gravity' AND r = height - 1)
    GROUP BY board_id, r, c
    UNION ALL
    SELECT k.board_id, k.r, k.c, min(k.seq)
    FROM placed below JOIN board_clicks k ON k.board_id = below.board_id AND k.c = below.c AND k.r = below.r - 1
    WHERE button = 'left' AND game = 'gravity' AND k.seq > below.seq
    GROUP BY k.board_id, k.r, k.c
), numbered AS (
    SELECT placed.*, run_length, row_number() OVER turns AS step,
        first_label + (row_number() OVER turns - 1) % 2 AS label
    FROM placed JOIN sized_boards USING (board_id)
    WINDOW turns AS (PARTITION BY board_id ORDER BY seq)
), full_lines AS (
    SELECT head.board_id, max(member.step) AS step
    FROM numbered head, axes, numbered member
    WHERE member.board_id = head.board_id AND member.label = head.label
        AND (member.r - head.r) * dc = (member.c - head.c) * dr
        AND CASE axis WHEN 'row' THEN member.c - head.c ELSE member.r - head.r END BETWEEN 0 AND head.run_length - 1
    GROUP BY head.board_id, head.step, head.run_length, axis
    HAVING count(*) = head.run_length
)
SELECT board_id, seq, r, c, step, label, step IS NOT DISTINCT FROM won_at AS wins
FROM numbered LEFT JOIN (SELECT board_id, min(step) AS won_at FROM full_lines GROUP BY board_id) USING (board_id)
WHERE won_at IS NULL OR step <= won_at
