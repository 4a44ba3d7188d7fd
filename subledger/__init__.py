"""Subscription analytics on Spark.

Reads landed user exports, subscription lifecycle events and product usage
events, cleans and validates them, maintains a star-schema warehouse
(users, plans, dates, subscription facts) and computes recurring-revenue,
churn, cohort, lifecycle and usage metrics as Spark DataFrame jobs.

Layout:
  functions/  column expressions (date parsing and keys, exact ratios, missing-value tokens)
  sources/    readers for landed files and warehouse tables, CSV and JDBC sinks
  operators/  DataFrame -> DataFrame building blocks (cleaning, checks, keys, lifecycle, usage)
  plans/      runnable jobs: each takes (spark, tables_dir) and returns a DataFrame
  streaming/  Structured Streaming jobs over landing folders
"""

__all__ = ["config"]
