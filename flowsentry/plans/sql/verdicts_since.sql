-- Verdicts strictly after the high-water mark 2024-03-28 00:00 UTC, one row per flow.
SELECT DISTINCT * FROM verdicts WHERE ts > TIMESTAMPTZ '2024-03-28 00:00:00+00'
