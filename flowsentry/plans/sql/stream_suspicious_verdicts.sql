-- Attacks, and normal verdicts strictly below confidence 0.5, each flow stored once.
SELECT DISTINCT * FROM verdicts WHERE prediction <> 0 OR (prediction = 0 AND probability < 0.5)
