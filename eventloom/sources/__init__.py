"""Where records come from and where tables go: topics, files, Parquet, CSV."""
