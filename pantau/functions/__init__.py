"""Column expressions used across the pipeline. All are native Spark expressions."""
