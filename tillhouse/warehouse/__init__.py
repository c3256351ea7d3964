"""Versioned tables and the Spark jobs that load, modify, clone and expire them.

Rows are stored in immutable Parquet files. Each table has an append-only transaction log that
records the files each statement added and removed, so reading a version is a plain scan of its
files. A change becomes visible only when its log entry is committed, so readers never see partial
writes and a failed job can safely be rerun. Each table supports a single writer at a time.
"""
