"""Column-level functions: parsing, formatting and bucketing, all Spark built-ins."""
