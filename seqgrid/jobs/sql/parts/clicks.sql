-- The click log without repeats.
SELECT DISTINCT * FROM cell_events
