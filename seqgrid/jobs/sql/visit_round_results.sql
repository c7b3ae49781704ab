-- uses: round_results
SELECT * FROM round_results
