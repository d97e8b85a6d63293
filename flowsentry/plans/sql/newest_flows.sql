-- The fifty newest verdicts of the last four hours (cut-off included), newest first.
WITH d AS (SELECT DISTINCT * FROM verdicts WHERE ts >= TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 4 HOUR),
r AS (SELECT *, row_number() OVER (ORDER BY ts DESC, flow_id DESC) AS position FROM d)
SELECT * FROM r WHERE position <= 50
