"""Column expressions: JSON cells, column names, display text and delimited text."""
