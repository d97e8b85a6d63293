-- Hold-out when flow_id is a multiple of five; training folds (flow_id div 5) mod 5.
SELECT flow_id,
  CASE WHEN flow_id % 5 = 0 THEN 'holdout' ELSE 'train' END AS split,
  CASE WHEN flow_id % 5 <> 0 THEN CAST((flow_id // 5) % 5 AS INTEGER) END AS fold
FROM labelled_flows WHERE label IS NOT NULL
