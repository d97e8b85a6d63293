-- The thirteen legacy state flags per labelled flow.
SELECT flow_id,
  CASE WHEN contains(state, 'E') THEN 1 ELSE 0 END AS flag_e,
  CASE WHEN contains(state, 's') THEN 1 ELSE 0 END AS flag_s,
  CASE WHEN contains(state, 'C') THEN 1 ELSE 0 END AS flag_c,
  CASE WHEN contains(state, 'P') THEN 1 ELSE 0 END AS flag_p,
  CASE WHEN contains(state, 'D') THEN 1 ELSE 0 END AS flag_d,
  CASE WHEN contains(state, 'R') THEN 1 ELSE 0 END AS flag_r,
  CASE WHEN contains(state, 'O') THEN 1 ELSE 0 END AS flag_o,
  CASE WHEN contains(state, 'N') THEN 1 ELSE 0 END AS flag_n,
  CASE WHEN contains(state, 'X') THEN 1 ELSE 0 END AS flag_x,
  CASE WHEN contains(state, 'F') THEN 1 ELSE 0 END AS flag_f,
  CASE WHEN contains(state, 'Q') THEN 1 ELSE 0 END AS flag_q,
  CASE WHEN contains(state, 'T') THEN 1 ELSE 0 END AS flag_t,
  CASE WHEN contains(state, 'I') THEN 1 ELSE 0 END AS flag_i
FROM labelled_flows
