"""Reading and writing files: CSV, text lines, Parquet history tables, versioned tables and scratch space."""
