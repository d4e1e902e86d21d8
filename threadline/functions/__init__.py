"""Column expressions: time conversions, field normalisation, sentiment."""
