-- Distinct flows per zone and class in each UTC minute, hour and day that has any.
WITH flows AS (SELECT DISTINCT flow_id, zone, ts, prediction FROM verdicts),
widths AS (SELECT unnest(['minute', 'hour', 'day']) AS width)
SELECT zone, width, date_trunc(width, ts) AS bucket_start, prediction, count(*) AS flow_count
FROM flows CROSS JOIN widths
GROUP BY ALL
