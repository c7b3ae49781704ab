-- One board per round, in place of the stored boards.
-- uses: page_rounds
SELECT [visit_id, round_no] AS board_id, game AS config_id, NULL AS player_id, NULL AS opened_at FROM page_rounds
