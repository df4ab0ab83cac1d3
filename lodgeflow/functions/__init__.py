"""Column expressions for reading fields out of raw log text."""
