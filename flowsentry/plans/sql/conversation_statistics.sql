SELECT zone,
       least(src_addr, dst_addr) AS host_a,
       greatest(src_addr, dst_addr) AS host_b,
       count(*) FILTER (WHERE src_addr <= dst_addr) AS flows_a_to_b,
       count(*) FILTER (WHERE src_addr > dst_addr) AS flows_b_to_a,
       count(*) FILTER (WHERE prediction <> 0) AS attack_flows,
       min(ts) AS first_seen,
       max(ts) AS last_seen
FROM (SELECT DISTINCT flow_id, zone, src_addr, dst_addr, prediction, ts FROM verdicts)
GROUP BY 1, 2, 3
