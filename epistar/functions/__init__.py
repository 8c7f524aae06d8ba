"""Column expressions: exact rates and rounding."""
