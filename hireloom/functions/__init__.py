"""Column expressions for timestamps, strings and JSON values."""
