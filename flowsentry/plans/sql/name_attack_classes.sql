-- Each stored verdict's class name and anomaly flag, one row per flow.
SELECT DISTINCT flow_id, prediction,
  CASE WHEN prediction BETWEEN 0 AND 9 THEN (['normal', 'syn_flooding', 'ack_flooding', 'host_bruteforce', 'http_flooding', 'udp_flooding', 'arp_spoofing', 'port_scanning', 'scan_os', 'scan_host_discovery'])[prediction + 1] END AS attack_name,
  CASE WHEN prediction = 0 THEN 0 ELSE 1 END AS is_anomaly
FROM verdicts
