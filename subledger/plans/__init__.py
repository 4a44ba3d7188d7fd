"""Runnable jobs.  Each job takes ``(spark, tables_dir)`` (plus optional run
parameters) and returns a DataFrame; ``tables_dir`` holds the tables as
``<name>.parquet``."""
