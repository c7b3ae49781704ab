-- uses: page_rounds
SELECT * FROM page_rounds
