-- Every stored verdict exactly as stored, repeats included.
SELECT * FROM verdicts
