-- Every address of a zone in either role.
WITH flows AS (SELECT DISTINCT flow_id, zone, ts, src_addr, dst_addr, src_mac, dst_mac, prediction FROM verdicts),
roles AS (
  SELECT zone, ts, src_addr AS address, src_mac AS mac, true AS sent, prediction FROM flows
  UNION ALL
  SELECT zone, ts, dst_addr, dst_mac, false, prediction FROM flows
)
SELECT zone, address,
  coalesce(list_sort(list(DISTINCT mac) FILTER (WHERE mac <> ' ')), []) AS macs,
  count(*) FILTER (WHERE sent) AS flows_sent,
  count(*) FILTER (WHERE NOT sent) AS flows_received,
  count(*) FILTER (WHERE sent AND prediction <> 0) AS attacks_sent,
  count(*) FILTER (WHERE NOT sent AND prediction <> 0) AS attacks_received,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM roles WHERE address <> ' '
GROUP BY zone, address
