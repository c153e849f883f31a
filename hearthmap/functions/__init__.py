"""Column expressions and numeric helpers that run inside Spark tasks."""
