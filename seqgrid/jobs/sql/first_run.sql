-- uses: first_runs
SELECT * FROM first_runs
