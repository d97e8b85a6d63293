-- Distinct flows per registered zone and class over the last seven days.
SELECT zone, prediction, CASE WHEN prediction BETWEEN 0 AND 9 THEN (['normal', 'syn_flooding', 'ack_flooding', 'host_bruteforce', 'http_flooding', 'udp_flooding', 'arp_spoofing', 'port_scanning', 'scan_os', 'scan_host_discovery'])[prediction + 1] END AS attack_name, count(DISTINCT flow_id) AS flow_count
FROM verdicts
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' - INTERVAL 10080 MINUTE AND zone IN (SELECT name FROM zones)
GROUP BY zone, prediction
