"""Data sources: Parquet data folders, CSV file stages, and line archives."""
