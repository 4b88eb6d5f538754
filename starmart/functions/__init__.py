"""Column expressions: dates, amounts, strict text parsing and distances."""
