-- One row per flow_id of the store.
SELECT DISTINCT * FROM verdicts
