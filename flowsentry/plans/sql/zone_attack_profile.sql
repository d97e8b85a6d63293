-- Distinct flows for every registered zone name and every class 0-9, zeros included.
WITH z AS (SELECT DISTINCT name AS zone FROM zones WHERE name IS NOT NULL),
c AS (SELECT CAST(range AS INTEGER) AS prediction FROM range(10)),
n AS (SELECT zone, prediction, count(DISTINCT flow_id) AS flow_count FROM verdicts GROUP BY zone, prediction)
SELECT z.zone, c.prediction,
  CASE WHEN c.prediction BETWEEN 0 AND 9 THEN (['normal', 'syn_flooding', 'ack_flooding', 'host_bruteforce', 'http_flooding', 'udp_flooding', 'arp_spoofing', 'port_scanning', 'scan_os', 'scan_host_discovery'])[c.prediction + 1] END AS attack_name,
  coalesce(n.flow_count, 0) AS flow_count
FROM z CROSS JOIN c LEFT JOIN n ON n.zone = z.zone AND n.prediction = c.prediction
