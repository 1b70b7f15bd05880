"""Data quality checks for database constraints that Parquet does not enforce, and reconciliation between stages."""
