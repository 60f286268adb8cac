"""Column expressions, and the NumPy arithmetic that runs inside tasks."""
