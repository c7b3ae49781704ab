-- uses: flag_decisions
SELECT * FROM flag_decisions
