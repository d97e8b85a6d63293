-- Each message's two rates: the finite number of the trimmed text in decimal or exponent form, else null.
WITH p AS (
  SELECT msg_id, zone, ts,
    CASE WHEN ok THEN json_extract_string(j, '$.State') END AS state,
    CASE WHEN ok THEN json_extract_string(j, '$.Proto') END AS proto,
    CASE WHEN ok THEN json_extract_string(j, '$.SrcRate') END AS src_text,
    CASE WHEN ok THEN json_extract_string(j, '$.DstRate') END AS dst_text
  FROM (SELECT *, TRY_CAST(value AS JSON) AS j, coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS ok FROM flow_messages)
)
SELECT msg_id, CASE WHEN regexp_full_match(trim(src_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(src_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(src_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) + 0.0 END AS src_rate, CASE WHEN regexp_full_match(trim(dst_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(dst_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(dst_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) + 0.0 END AS dst_rate FROM p
