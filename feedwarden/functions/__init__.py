"""Column expressions for strings, timestamps and exact numerics, using only built-in Spark functions."""
