"""Column-expression helpers: pure Spark expressions, no Python per row."""
