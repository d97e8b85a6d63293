-- Rates that are null, non-finite or zero replaced by the mean of the column's other values.
WITH m AS (
  SELECT avg(src_rate) FILTER (WHERE isfinite(src_rate) AND src_rate <> 0) AS ms,
         avg(dst_rate) FILTER (WHERE isfinite(dst_rate) AND dst_rate <> 0) AS md
  FROM labelled_flows
)
SELECT flow_id,
  CASE WHEN isfinite(src_rate) AND src_rate <> 0 THEN src_rate ELSE m.ms END AS src_rate,
  CASE WHEN isfinite(dst_rate) AND dst_rate <> 0 THEN dst_rate ELSE m.md END AS dst_rate
FROM labelled_flows, m
