"""How far the values of a column have moved between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.session import cut_lineage


def value_distances(values: DataFrame, keys: list[str]) -> DataFrame:
    """The largest difference between two distributions, for each of many columns.

    ``values`` holds ``keys`` (which name a column), a double ``x``, and how many
    values equal to it the column has ``now`` and had ``before``; rows of one value
    are added up.  Returns ``keys``, ``values_now``, ``values_before`` and
    ``distance``: the largest difference, over all numbers, between the shares of
    values up to that number; null if either side has none.

    Values are counted, then dealt to ranges by column and value.  Totals of the
    ranges tell how many values lie before each, so that every range is gone through
    by itself and a column of any length is spread over many tasks.
    """
    sides = ["now", "before"]
    counted = cut_lineage(values.groupBy(*keys, "x").agg(*[F.sum(s).alias(s) for s in sides])
                          .repartitionByRange(*keys, "x").withColumn("range", F.spark_partition_id()), "value-counts")
    column = Window.partitionBy(*keys)
    earlier = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut_lineage(counted.groupBy(*keys, "range").agg(*[F.sum(s).alias(s) for s in sides]).select(
        *keys, "range", *[F.sum(s).over(column).alias(f"values_{s}") for s in sides],
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_earlier") for s in sides]), "value-ranges")
    upto = Window.partitionBy(*keys, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.col(f"{s}_earlier") + F.sum(s).over(upto), F.col(f"values_{s}")) for s in sides]
    return (counted.join(ranges, [*keys, "range"]).withColumn("apart", F.abs(shares[0] - shares[1]))
            .groupBy(*keys, "values_now", "values_before").agg(F.max("apart").alias("distance")))
