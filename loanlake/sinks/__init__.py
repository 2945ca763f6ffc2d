"""Table writes and reads: Parquet, partitioned Parquet, text, catalog and JDBC."""
