-- uses: session_outcomes
SELECT * FROM session_outcomes WHERE outcome <> 'open'
