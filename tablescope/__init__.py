"""tablescope: automated table analysis as composable Spark DataFrame operators.

Every operator takes DataFrames (and plain parameters) and returns a lazy
DataFrame, so Catalyst sees the whole plan: filters and projections reach the
scan, aggregations run partial-then-final, and nothing is sampled unless a
caller asks for a sample.

Subpackages
-----------
functions  column expressions shared by the operators (roles, missing, rounding)
sources    readers: parquet tables, CSV uploads, encodings, workbooks, JDBC
operators  profiling, quality, cleaning, statistics, findings, comparison,
           time series, machine learning
plans      domain reports built from the operators (transactions, catalogue,
           retail, rides, leaderboards) and the dashboard refresh writers
streaming  incremental versions of dashboard aggregates (Structured Streaming)
jobs       ready-to-run jobs of (spark, data_dir) that read the standard tables
"""

__version__ = "0.1.0"
