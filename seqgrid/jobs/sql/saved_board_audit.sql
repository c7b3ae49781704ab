-- uses: save_statuses
SELECT * FROM save_statuses
