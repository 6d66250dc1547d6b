"""Data quality checks, profiling and metrics for staging and the warehouse."""
