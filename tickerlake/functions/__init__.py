"""Column expressions: JSON payload fields, price labels and dates."""
