"""Column expressions for tokens, vectors, scores and times, plus executor-side helpers."""
