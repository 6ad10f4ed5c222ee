"""Data sources and sinks: Parquet folders, CSV files, databases and the table store."""
