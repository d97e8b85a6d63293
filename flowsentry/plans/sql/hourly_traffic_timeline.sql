-- Normal and anomalous distinct flows per zone per bucket of 3600000000 microseconds since the epoch,
-- from each zone's first to last bucket, empty buckets as zeros.
WITH f AS (SELECT DISTINCT flow_id, zone, ts, prediction FROM verdicts),
c AS (
  SELECT zone, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS bucket,
    count(*) FILTER (WHERE prediction = 0) AS normal_count,
    count(*) FILTER (WHERE prediction <> 0) AS anomalous_count
  FROM f GROUP BY 1, 2
),
r AS (SELECT zone, min(bucket) AS lo, max(bucket) AS hi FROM c GROUP BY zone),
g AS (SELECT zone, unnest(range(lo, hi + 1)) AS bucket FROM r)
SELECT g.zone, to_timestamp(0) + to_microseconds(g.bucket * 3600000000) AS bucket_start,
  coalesce(c.normal_count, 0) AS normal_count, coalesce(c.anomalous_count, 0) AS anomalous_count
FROM g LEFT JOIN c ON c.zone = g.zone AND c.bucket = g.bucket
