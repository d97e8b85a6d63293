-- Every labelled flow's protocol index in the training vocabulary (k for an unseen one)
-- and its one-hot vector of k slots (all zeros when unseen).
WITH t AS (SELECT coalesce(proto, ' ') AS proto FROM labelled_flows WHERE label IS NOT NULL AND flow_id % 5 <> 0),
c AS (SELECT proto, count(*) AS n FROM t GROUP BY proto),
v AS (SELECT proto, row_number() OVER (ORDER BY n DESC, proto) - 1 AS idx FROM c),
k AS (SELECT count(*) AS k FROM v)
SELECT l.flow_id, CAST(coalesce(v.idx, k.k) AS INTEGER) AS proto_index,
  list_transform(range(k.k), lambda i: CASE WHEN i = coalesce(v.idx, k.k) THEN 1.0 ELSE 0.0 END) AS proto_onehot
FROM labelled_flows l CROSS JOIN k LEFT JOIN v ON v.proto = coalesce(l.proto, ' ')
