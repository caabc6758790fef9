"""Column expressions built from Spark functions, and helpers for the few steps that run in NumPy."""
