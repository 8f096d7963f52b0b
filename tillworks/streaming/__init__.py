"""Structured Streaming jobs that incrementally update a store's tables.

Each ``start_*`` function takes a store and streaming DataFrames from any source, and returns the
running query. Each ``stream_*`` job runs that query until all available Parquet files are processed.

The files in ``sql`` define the expected output of the jobs with the same names, in DuckDB SQL.
"""
