"""Reading the service's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw uploaded lines: read with an explicit schema so that no inference job
# runs and the reader never guesses types from a sample.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CSV_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("has_headers", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
])

SCHEMAS = {"csv_lines": CSV_LINES_SCHEMA, "csv_files": CSV_FILES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
