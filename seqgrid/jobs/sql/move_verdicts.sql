-- uses: click_verdicts
SELECT * FROM click_verdicts
