"""Column expressions for months, tonnes and delimited text."""
