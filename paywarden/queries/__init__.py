"""Predefined query entry points. Each takes a SparkSession and a folder of Parquet inputs and returns one DataFrame.

Queries run as of `analysis.AS_OF` and refresh cases as of `analysis.REFRESH_AS_OF`. Those that run a job or a stream
write their tables and reports to a new warehouse under the session's `spark.checkpoint.dir`. To set the as-of time or
the output location, call `paywarden.jobs` or `paywarden.streaming` directly.
"""
