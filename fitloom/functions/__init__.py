"""Column expressions: each function builds a ``Column`` without triggering a Spark job."""
