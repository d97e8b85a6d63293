-- One row per message id: protocol (null as one space), rates (unusable as 0.0) and fifteen state flags.
WITH p AS (
  SELECT msg_id, zone, ts,
    CASE WHEN ok THEN json_extract_string(j, '$.State') END AS state,
    CASE WHEN ok THEN json_extract_string(j, '$.Proto') END AS proto,
    CASE WHEN ok THEN json_extract_string(j, '$.SrcRate') END AS src_text,
    CASE WHEN ok THEN json_extract_string(j, '$.DstRate') END AS dst_text
  FROM (SELECT *, TRY_CAST(value AS JSON) AS j, coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS ok FROM flow_messages)
),
d AS (SELECT DISTINCT msg_id, zone, ts, state, proto, src_text, dst_text FROM p)
SELECT msg_id, zone, ts, coalesce(proto, ' ') AS proto,
  coalesce(CASE WHEN regexp_full_match(trim(src_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(src_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(src_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) + 0.0 END, 0.0) AS src_rate,
  coalesce(CASE WHEN regexp_full_match(trim(dst_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(dst_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(dst_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) + 0.0 END, 0.0) AS dst_rate,
  CASE WHEN contains(state, 'E') THEN 1 ELSE 0 END AS flag_uc_e,
  CASE WHEN contains(state, 'S') THEN 1 ELSE 0 END AS flag_uc_s,
  CASE WHEN contains(state, 'C') THEN 1 ELSE 0 END AS flag_uc_c,
  CASE WHEN contains(state, 'P') THEN 1 ELSE 0 END AS flag_uc_p,
  CASE WHEN contains(state, 'D') THEN 1 ELSE 0 END AS flag_uc_d,
  CASE WHEN contains(state, 'R') THEN 1 ELSE 0 END AS flag_uc_r,
  CASE WHEN contains(state, 'O') THEN 1 ELSE 0 END AS flag_uc_o,
  CASE WHEN contains(state, 'N') THEN 1 ELSE 0 END AS flag_uc_n,
  CASE WHEN contains(state, 'X') THEN 1 ELSE 0 END AS flag_uc_x,
  CASE WHEN contains(state, 'f') THEN 1 ELSE 0 END AS flag_lc_f,
  CASE WHEN contains(state, 'Q') THEN 1 ELSE 0 END AS flag_uc_q,
  CASE WHEN contains(state, 's') THEN 1 ELSE 0 END AS flag_lc_s,
  CASE WHEN contains(state, 'T') THEN 1 ELSE 0 END AS flag_uc_t,
  CASE WHEN contains(state, 'I') THEN 1 ELSE 0 END AS flag_uc_i,
  CASE WHEN contains(state, 'F') THEN 1 ELSE 0 END AS flag_uc_f
FROM d
