-- The page actions as clicks on the board of their round.
-- uses: numbered_actions
SELECT [visit_id, round_no] AS board_id, seq, ts, kind AS button, r, c FROM numbered_actions
