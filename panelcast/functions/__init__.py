"""Column-expression helpers: strict parsing, ticker names, guarded arithmetic."""
