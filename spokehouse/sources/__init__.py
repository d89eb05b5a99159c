"""Sources and sinks: CSV files, Parquet directories, catalog tables and relational databases."""
