"""Column expressions built from Spark built-in functions (no Python UDFs)."""
