"""Where data comes from: Parquet tables, landed CSV lines, CSV files, streams."""
