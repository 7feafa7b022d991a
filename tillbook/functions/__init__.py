"""Column expressions for null handling, date and number parsing, and monetary amounts."""
