-- Per registered zone, the ten source addresses with the most suspicious flows in the last
-- seven days before 2024-03-31 UTC, with their share of the zone's suspicious flows.
WITH a AS (
  SELECT DISTINCT flow_id, zone, src_addr FROM verdicts
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 10080 MINUTE
    AND zone IN (SELECT name FROM zones)
    AND (prediction <> 0 OR (prediction = 0 AND probability < 0.5))
),
h AS (SELECT zone, src_addr, count(*) AS alert_count FROM a GROUP BY zone, src_addr),
r AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY alert_count DESC, src_addr ASC NULLS FIRST) AS host_rank,
    sum(alert_count) OVER (PARTITION BY zone) AS zone_alerts
  FROM h
)
SELECT zone, CAST(host_rank AS INTEGER) AS host_rank, src_addr, alert_count, alert_count / zone_alerts AS alert_share
FROM r WHERE host_rank <= 10
