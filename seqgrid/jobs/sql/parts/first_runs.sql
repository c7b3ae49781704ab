-- The claim that first completed four in a line on each grid.
-- uses: owned_cells, axes
WITH windows AS (
    SELECT head.grid_id, max(member.seq) AS seq
    FROM owned_cells head, axes, range(4) AS reach(n), owned_cells member
    WHERE member.grid_id = head.grid_id AND member.label = head.label
        AND member.r = head.r + n * dr AND member.c = head.c + n * dc
    GROUP BY head.grid_id, head.seq, axis
    HAVING count(*) = 4
)
SELECT grid_id, label, seq AS completed_seq, r, c
FROM owned_cells JOIN (SELECT grid_id, min(seq) AS seq FROM windows GROUP BY grid_id) USING (grid_id, seq)
