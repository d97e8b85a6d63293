-- Labelled rows with a label: protocol (null as one space), finite rates (else 0.0), flags and label.
SELECT flow_id, coalesce(proto, ' ') AS proto,
  CASE WHEN isfinite(src_rate) THEN src_rate ELSE 0.0 END AS src_rate,
  CASE WHEN isfinite(dst_rate) THEN dst_rate ELSE 0.0 END AS dst_rate,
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
  CASE WHEN contains(state, 'F') THEN 1 ELSE 0 END AS flag_uc_f,
  label
FROM labelled_flows WHERE label IS NOT NULL
