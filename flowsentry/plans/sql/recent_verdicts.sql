-- Verdicts strictly after 2024-03-31 00:00 UTC minus ten minutes, one row per flow.
SELECT DISTINCT * FROM verdicts WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 10 MINUTE
