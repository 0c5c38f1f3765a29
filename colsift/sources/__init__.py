"""CSV and Parquet readers, compact Parquet writers and directory utilities."""
