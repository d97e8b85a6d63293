-- Distinct flows per class strictly within the last ten minutes before 2024-03-31 UTC.
SELECT prediction, count(DISTINCT flow_id) AS flow_count
FROM verdicts WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 10 MINUTE GROUP BY prediction
