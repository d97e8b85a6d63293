-- The twenty newest hourly buckets of each zone's gap-filled timeline, slot 0 the newest.
WITH f AS (SELECT DISTINCT flow_id, zone, ts, prediction FROM verdicts),
c AS (
  SELECT zone, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS bucket,
    count(*) FILTER (WHERE prediction = 0) AS normal_count,
    count(*) FILTER (WHERE prediction <> 0) AS anomalous_count
  FROM f GROUP BY 1, 2
),
r AS (SELECT zone, min(bucket) AS lo, max(bucket) AS hi FROM c GROUP BY zone),
g AS (SELECT zone, unnest(range(lo, hi + 1)) AS bucket FROM r),
t AS (
  SELECT g.zone, g.bucket, coalesce(c.normal_count, 0) AS normal_count, coalesce(c.anomalous_count, 0) AS anomalous_count,
    row_number() OVER (PARTITION BY g.zone ORDER BY g.bucket DESC) - 1 AS slot
  FROM g LEFT JOIN c ON c.zone = g.zone AND c.bucket = g.bucket
)
SELECT zone, CAST(slot AS INTEGER) AS slot, to_timestamp(0) + to_microseconds(bucket * 3600000000) AS bucket_start,
  normal_count, anomalous_count
FROM t WHERE slot < 20
