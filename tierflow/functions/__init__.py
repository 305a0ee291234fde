"""Column expression functions that take columns and return a column."""
