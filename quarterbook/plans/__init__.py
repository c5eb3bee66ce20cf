"""Runnable jobs, one module per area.

Every job is a function `job(spark, data_dir, **options) -> DataFrame`. `data_dir` contains the input tables, each
stored as `NAME.parquet` or published there by an earlier job. Jobs that write take the workspace directory as `output`;
if it is omitted, they write to a temporary directory that exists for the lifetime of the application.
"""
