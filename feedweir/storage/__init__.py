"""Storage layer for job-managed data: shared folders, Parquet files and warehouse tables."""
