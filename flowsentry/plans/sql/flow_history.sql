-- Verdicts strictly within the last four hours, oldest first, numbered from 1.
WITH d AS (SELECT DISTINCT * FROM verdicts WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 4 HOUR)
SELECT *, row_number() OVER (ORDER BY ts, flow_id) AS position FROM d
