"""Storage layer: Parquet tables with atomic commits, and their write operations."""
