-- The mines that the opening row of each round dealt.
-- uses: numbered_actions
SELECT [visit_id, round_no] AS board_id, unnest(mine_offsets) AS cell_offset FROM numbered_actions WHERE opens_round
