-- uses: click_verdicts
SELECT config_id, verdict, count(DISTINCT board_id) AS n_boards, count(*) AS n_clicks,
    count(*) / sum(count(*)) OVER (PARTITION BY config_id) AS share
FROM click_verdicts JOIN boards USING (board_id)
GROUP BY config_id, verdict
