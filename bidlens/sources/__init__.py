"""Data sources and sinks: Parquet and CSV directories, JDBC databases and versioned stores."""
