-- Protocol categories of the training split numbered by falling count, ties by text.
WITH t AS (SELECT coalesce(proto, ' ') AS proto FROM labelled_flows WHERE label IS NOT NULL AND flow_id % 5 <> 0),
c AS (SELECT proto, count(*) AS flow_count FROM t GROUP BY proto)
SELECT proto, CAST(row_number() OVER (ORDER BY flow_count DESC, proto) - 1 AS INTEGER) AS proto_index, flow_count FROM c
