"""Column functions: JSON parsing, rate casting, gap filling, state flags, class names, confidence, ranking."""
