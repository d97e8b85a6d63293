-- The conversation table of zone 'core-dc'.
SELECT DISTINCT flow_id, src_addr, dst_addr, src_mac, dst_mac, CASE WHEN prediction BETWEEN 0 AND 9 THEN (['normal', 'syn_flooding', 'ack_flooding', 'host_bruteforce', 'http_flooding', 'udp_flooding', 'arp_spoofing', 'port_scanning', 'scan_os', 'scan_host_discovery'])[prediction + 1] END AS attack_name, probability
FROM verdicts WHERE zone = 'core-dc'
