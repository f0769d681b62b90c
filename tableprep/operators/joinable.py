"""Columns by which tables can be joined: one column's values lie in another's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.session import cut_lineage

COLUMN = ["file_id", "col_index"]
OTHER = ["other_file_id", "other_col_index"]


def joinable_columns(cells: DataFrame, within: str, share: float = 0.9) -> DataFrame:
    """Pairs of columns of different files where at least ``share`` of the first
    column's distinct values occur in the second.

    ``cells``: file_id, col_index, value and ``within``, the group of files that are
    compared with each other.  Nulls are no values, and copies count once.  Returns
    file_id, col_index, other_file_id, other_col_index, distinct_values, shared and
    share.

    A column may miss few of its values in the other, so of any few more at least
    one must be there.  Only the values that the fewest columns have are therefore
    looked up in an index from values to columns, and only pairs found by them are
    compared in full.  No pair is lost by that.
    """
    values = cut_lineage(cells.where("value is not null").select(F.col(within).alias("within"), *COLUMN, "value").distinct(),
                         "column-values")
    holders = cut_lineage(values.groupBy("within", "value").agg(F.count("*").alias("holders")), "value-holders")
    # the fewest holders first, in an order of its own among equals
    rarity = F.col("holders") + F.pmod(F.xxhash64("value"), F.lit(1 << 20)) / (1 << 20)
    ranked = cut_lineage(values.join(holders, ["within", "value"]).withColumn("rarity", rarity), "ranked-values")
    missing = F.floor((1 - share) * F.col("distinct_values") + 1e-9)
    bounds = cut_lineage(ranked.groupBy(*COLUMN).agg(
        F.count("*").alias("distinct_values"), F.percentile_approx("rarity", min(1.0, 1.1 * (1 - share)), 1000).alias("bound")),
        "column-sizes")
    below = ranked.join(bounds, COLUMN).where("rarity <= bound")
    # an estimated bound may leave out too many: then all values are looked up
    enough = cut_lineage(below.groupBy(*COLUMN, "distinct_values").agg(F.count("*").alias("rare"))
                         .where(F.col("rare") > missing).select(*COLUMN, F.lit(True).alias("enough")), "rare-values")
    probes = (ranked.join(bounds, COLUMN).join(enough, COLUMN, "left")
              .where("enough is null or rarity <= bound").where("holders > 1")
              .select("within", "value", *COLUMN, "distinct_values"))
    index = values.select("within", "value", *[F.col(c).alias(o) for c, o in zip(COLUMN, OTHER)])
    sizes = bounds.select(*[F.col(c).alias(o) for c, o in zip(COLUMN, OTHER)], F.col("distinct_values").alias("other_values"))
    pairs = cut_lineage(probes.join(index, ["within", "value"]).where("file_id <> other_file_id")
                        .select(*COLUMN, *OTHER, "distinct_values").distinct().join(sizes, OTHER)
                        .where(F.col("other_values") >= F.col("distinct_values") - missing).drop("other_values"), "column-pairs")
    shared = (pairs.join(values.select(*COLUMN, "value"), COLUMN)
              .join(index.select(*OTHER, "value"), [*OTHER, "value"])
              .groupBy(*COLUMN, *OTHER, "distinct_values").agg(F.count("*").alias("shared")))
    return shared.where(F.col("shared") >= F.col("distinct_values") - missing).withColumn(
        "share", F.col("shared") / F.col("distinct_values"))
