-- Rows of zone 'core-dc' whose displayed text contains 'flood', ignoring case.
WITH conv AS (
  SELECT DISTINCT flow_id, src_addr, dst_addr, src_mac, dst_mac, CASE WHEN prediction BETWEEN 0 AND 9 THEN (['normal', 'syn_flooding', 'ack_flooding', 'host_bruteforce', 'http_flooding', 'udp_flooding', 'arp_spoofing', 'port_scanning', 'scan_os', 'scan_host_discovery'])[prediction + 1] END AS attack_name, probability
  FROM verdicts WHERE zone = 'core-dc'
)
SELECT * FROM conv
WHERE coalesce(contains(lower(src_addr), 'flood'), false)
   OR coalesce(contains(lower(dst_addr), 'flood'), false)
   OR coalesce(contains(lower(src_mac), 'flood'), false)
   OR coalesce(contains(lower(dst_mac), 'flood'), false)
   OR coalesce(contains(lower(attack_name), 'flood'), false)
   OR coalesce(contains(printf('%.4f', probability), 'flood'), false)
