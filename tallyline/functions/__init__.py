"""Column expressions built entirely from native Spark functions to avoid Python UDF overhead."""
