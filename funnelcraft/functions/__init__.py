"""Column-expression helpers: exact rounding, report rounding, dates and text."""
