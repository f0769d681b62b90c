"""Duplicate rows: counting, reporting and removing them.

All three are one hash aggregation keyed by the compared columns.  Spark
combines copies on the map side before the shuffle, so a group of copies
that holds a large share of the table shrinks to one row per map task and
never lands whole in one reducer.  Grouping keys compare nulls as equal and
normalise NaN and -0.0, which is the equality the reports promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import data_columns, q


def _key_columns(df: DataFrame, subset: list[str] | None, keep_flag: bool) -> list[str]:
    return list(subset) if subset else data_columns(df, keep_flag=keep_flag)


def duplicate_count(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row: rows, distinct rows over the key columns, and duplicates.

    Without ``subset`` every data column is compared (the bookkeeping
    outlier flag is left out).  With ``subset`` the second column is named
    ``distinct_keys``.
    """
    keys = _key_columns(df, subset, keep_flag=False)
    distinct_name = "distinct_keys" if subset else "distinct_rows"
    groups = df.groupBy(*[q(c) for c in keys]).agg(F.count(F.lit(1)).alias("copies"))
    return (groups.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
                       F.count(F.lit(1)).alias(distinct_name))
            .withColumn("duplicates", F.col("rows") - F.col(distinct_name)))


def drop_duplicates(df: DataFrame, keep_flag: bool = True) -> DataFrame:
    """Each distinct row once, values unchanged.

    The outlier flag, if present, is carried along and compared like any
    other column (``keep_flag=True``).
    """
    cols = data_columns(df, keep_flag=keep_flag)
    return df.select(*[q(c) for c in cols]).distinct()


def duplicate_report(df: DataFrame) -> DataFrame:
    """Rows that occur at least twice, each once, with their number of copies."""
    keys = data_columns(df)
    return (df.groupBy(*[q(c) for c in keys])
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
