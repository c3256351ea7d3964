"""Structured Streaming jobs that keep stored tables up to date.

The ``start_*`` functions return a running query. By default it processes all available data and
stops, which suits scheduled runs; with ``every`` it keeps running. A restarted query resumes from
its checkpoint.
"""
