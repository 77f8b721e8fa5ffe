"""Column expressions built entirely from native Spark functions, so no rows are serialized to Python."""
