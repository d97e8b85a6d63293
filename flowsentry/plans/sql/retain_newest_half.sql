-- The longest newest-first run of distinct verdicts within half the rows and half the bytes; a row's size is
-- 8 bytes per non-text column (six of them) plus the UTF-8 length of each text column.
WITH d AS (SELECT DISTINCT * FROM verdicts),
s AS (
  SELECT *, 48 + strlen(zone) + strlen(src_addr) + strlen(dst_addr) + strlen(src_mac) + strlen(dst_mac)
    + strlen(src_port) + strlen(dst_port) + strlen(state) + strlen(proto) AS size_bytes
  FROM d
),
r AS (
  SELECT *, count(*) OVER w AS n_rows, sum(size_bytes) OVER w AS n_bytes
  FROM s WINDOW w AS (ORDER BY ts DESC, flow_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT flow_id, zone, ts, src_addr, dst_addr, src_mac, dst_mac, src_port, dst_port, state, proto,
  src_rate, dst_rate, probability, prediction
FROM r WHERE n_rows <= (SELECT count(*) // 2 FROM s) AND n_bytes <= (SELECT sum(size_bytes) // 2 FROM s)
