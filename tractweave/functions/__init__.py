"""Column expressions for numbers, codes, dates, projections and polygon measurements."""
