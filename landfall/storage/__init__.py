"""Storage layer for loaded data and job state, backed by plain Parquet folders in shared storage."""
