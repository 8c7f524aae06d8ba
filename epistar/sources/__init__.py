"""Feed layouts and readers, and the layered Parquet table store."""
