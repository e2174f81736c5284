"""Data quality checks, profiling and audits."""
