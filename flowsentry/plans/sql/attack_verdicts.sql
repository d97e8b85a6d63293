-- Verdicts naming an attack class, one row per flow.
SELECT DISTINCT * FROM verdicts WHERE prediction <> 0
