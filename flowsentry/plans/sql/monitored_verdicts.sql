-- Verdicts of zones named exactly in the registry, one row per flow.
SELECT DISTINCT * FROM verdicts WHERE zone IN (SELECT name FROM zones)
