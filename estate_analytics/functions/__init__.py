"""Column expressions: ratios, rounding, calendar months, names, number spelling."""
