"""Storage layer: Parquet tables with atomic commits, catalog registration and scratch space."""
