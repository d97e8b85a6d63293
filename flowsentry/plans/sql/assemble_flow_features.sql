-- Every labelled flow's features: two finite rates (else 0.0), fifteen state flags, then k protocol slots.
WITH t AS (SELECT coalesce(proto, ' ') AS proto FROM labelled_flows WHERE label IS NOT NULL AND flow_id % 5 <> 0),
c AS (SELECT proto, count(*) AS n FROM t GROUP BY proto),
v AS (SELECT proto, row_number() OVER (ORDER BY n DESC, proto) - 1 AS idx FROM c),
k AS (SELECT count(*) AS k FROM v)
SELECT l.flow_id,
  list_concat(
    [CASE WHEN isfinite(l.src_rate) THEN l.src_rate ELSE 0.0 END, CASE WHEN isfinite(l.dst_rate) THEN l.dst_rate ELSE 0.0 END,
     CASE WHEN contains(l.state, 'E') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'S') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'C') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'P') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'D') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'R') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'O') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'N') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'X') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'f') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'Q') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 's') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'T') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'I') THEN 1.0 ELSE 0.0 END, CASE WHEN contains(l.state, 'F') THEN 1.0 ELSE 0.0 END],
    list_transform(range(k.k), lambda i: CASE WHEN i = coalesce(v.idx, k.k) THEN 1.0 ELSE 0.0 END)
  ) AS features
FROM labelled_flows l CROSS JOIN k LEFT JOIN v ON v.proto = coalesce(l.proto, ' ')
