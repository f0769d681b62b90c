"""Spark-native profiling and cleaning of uploaded tables.

The library profiles every column of a table (type, distinct values, missing
share, summary statistics, median), reports and removes duplicate rows, flags
and removes outliers by the interquartile rule, hashes and scales rows into
feature vectors, reads raw uploaded comma-separated lines into typed working
tables, and keeps versioned working tables with an audit trail and a profile
store.  Every operator takes and returns Spark DataFrames; the heavy work runs
as Spark jobs (aggregations, joins, windows, shuffles), never on the driver.
"""

__version__ = "0.1.0"
