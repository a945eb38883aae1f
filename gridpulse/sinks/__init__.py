"""Writers: the Parquet archive, topics and document indices."""
