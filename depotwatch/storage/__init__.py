"""Storage for job output: folders on shared storage and plain Parquet tables."""
