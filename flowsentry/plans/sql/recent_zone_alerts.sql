-- Suspicious flows of the last four hours in registered zones, ranked newest first per zone.
WITH a AS (
  SELECT DISTINCT * FROM verdicts
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 4 HOUR
    AND zone IN (SELECT name FROM zones)
    AND (prediction <> 0 OR probability < 0.5)
)
SELECT zone, flow_id, ts, src_addr, dst_addr, CASE WHEN prediction BETWEEN 0 AND 9 THEN (['normal', 'syn_flooding', 'ack_flooding', 'host_bruteforce', 'http_flooding', 'udp_flooding', 'arp_spoofing', 'port_scanning', 'scan_os', 'scan_host_discovery'])[prediction + 1] END AS attack_name, probability,
  CAST(row_number() OVER (PARTITION BY zone ORDER BY ts DESC, flow_id DESC) AS INTEGER) AS alert_rank
FROM a
