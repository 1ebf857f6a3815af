"""Data sources: raw files in an object store, JSON Lines and Parquet datasets."""
