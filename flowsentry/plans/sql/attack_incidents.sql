WITH flows AS (
    SELECT DISTINCT flow_id, zone, src_addr, dst_addr, prediction, ts FROM verdicts WHERE prediction <> 0
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER host > INTERVAL 30 MINUTES, true)::INT AS opens
    FROM flows WINDOW host AS (PARTITION BY zone, src_addr, prediction ORDER BY ts, flow_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY zone, src_addr, prediction ORDER BY ts, flow_id) AS incident FROM marked
)
SELECT zone, src_addr, prediction,
       CASE prediction WHEN 1 THEN 'syn_flooding' WHEN 2 THEN 'ack_flooding' WHEN 3 THEN 'host_bruteforce'
                       WHEN 4 THEN 'http_flooding' WHEN 5 THEN 'udp_flooding' WHEN 6 THEN 'arp_spoofing'
                       WHEN 7 THEN 'port_scanning' WHEN 8 THEN 'scan_os' WHEN 9 THEN 'scan_host_discovery' END AS attack_name,
       min(ts) AS started_at,
       max(ts) AS ended_at,
       count(*) AS flow_count,
       count(DISTINCT dst_addr) FILTER (WHERE dst_addr <> ' ') AS target_count
FROM numbered
GROUP BY zone, src_addr, prediction, incident
