-- The newest verdict: greatest ts, then greatest flow_id.
SELECT DISTINCT * FROM verdicts ORDER BY ts DESC, flow_id DESC LIMIT 1
