"""Source readers and table writers: Parquet, CSV, scratch space and the table store."""
