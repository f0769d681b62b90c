"""Exact and approximate quantiles of numeric columns, computed as Spark jobs.

Exact quantiles are the lower order statistics ``v_ceil(p*n)`` over the
non-null, non-NaN values of a column (no interpolation).  Distinct values are
counted, range-partitioned by column and value, and written.  Totals of the
ranges show which range holds a wanted rank; only there are the values gone
through one by one.  Copies of a value are combined before the shuffle, a
column's values spread over as many ranges as they need, and nothing but the
plan runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import as_value_double, numeric_columns, q
from tableprep.session import cut_lineage

# Number of partial sketches merged per column in the last step of the tree.
TREE_FAN_IN = 512


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot numeric columns to (feature, x): non-null, non-NaN doubles."""
    if not cols:
        return df.sparkSession.createDataFrame([], "feature string, x double")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), as_value_double(q(c)).alias("x"))
        for c in cols
    ])
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull())


def kll_k(accuracy: int) -> int:
    """KLL sketch size for a rank error well below 1/accuracy.

    A KLL sketch's normalized rank error is roughly 3/k at high confidence,
    so k = 10 * accuracy keeps it about three times below the allowance
    (and the sketch is exact while a column has at most k values).
    """
    return int(min(65535, max(200, 10 * accuracy)))


def sketch_table(values: DataFrame, keys: list[str], k: int, fan_in: int = TREE_FAN_IN) -> DataFrame:
    """Per key: n, min, max and a KLL quantile sketch of ``x``.

    Sketches are merged as a two-level tree: every input partition builds
    one partial sketch, partials are first merged within ``fan_in`` groups
    of partitions and the group sketches then per key, so no single task
    ever merges one sketch per input partition.
    """
    level1 = (values.withColumn("_part", F.spark_partition_id() % fan_in)
              .groupBy(*keys, "_part")
              .agg(F.count("x").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"),
                   F.kll_sketch_agg_double("x", k).alias("s")))
    return (level1.groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.min("mn").alias("mn"), F.max("mx").alias("mx"),
                 F.kll_merge_agg_double("s").alias("s")))


def sketch_quantiles(sketch: Column, n: Column, probs: list[float]) -> Column:
    """array of lower quantiles (rank ceil(p*n)) from a sketch; null when empty."""
    return F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(float(p)) for p in probs])))


def exact_quantiles(df: DataFrame, cols: list[str] | None = None,
                    probs: tuple[float, ...] = (0.5,)) -> DataFrame:
    """Exact lower quantiles: one row per (feature, prob) with value and n."""
    spark = df.sparkSession
    cols = numeric_columns(df) if cols is None else cols
    if not cols:
        return spark.createDataFrame([], "feature string, prob double, value double, n bigint")
    got = grouped_exact_quantiles(long_values(df, cols), probs)
    wanted = spark.createDataFrame([(c, float(p)) for c in cols for p in probs], "feature string, prob double")
    return (wanted.join(got, ["feature", "prob"], "left")
            .select("feature", "prob", "value", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def grouped_exact_quantiles(values: DataFrame, probs: tuple[float, ...] = (0.5,)) -> DataFrame:
    """Exact lower quantiles of a long (feature, x) frame, per feature.

    With a column ``copies``, each row stands for that many values.  Returns
    feature, prob, value, n.
    """
    copies = F.sum("copies") if "copies" in values.columns else F.count(F.lit(1))
    counted = cut_lineage(values.groupBy("feature", "x").agg(copies.alias("copies"))
                          .repartitionByRange("feature", "x").withColumn("range", F.spark_partition_id()),
                          "value-counts")
    by_feature = Window.partitionBy("feature")
    earlier = by_feature.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counted.groupBy("feature", "range").agg(F.sum("copies").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .withColumn("n", F.sum("size").over(by_feature)))
    rank = F.greatest(F.lit(1), F.ceil(F.col("prob") * F.col("n") - F.lit(1e-9)))
    wanted = (ranges.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("rank", rank - F.col("before")).where(F.col("rank").between(F.lit(1), F.col("size")))
              .select("feature", "range", "prob", "rank", "n"))
    upto = Window.partitionBy("feature", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    needed = counted.join(wanted.select("feature", "range").distinct(), ["feature", "range"], "left_semi")
    return (needed.withColumn("upto", F.sum("copies").over(upto)).join(wanted, ["feature", "range"])
            .where((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("copies")))
            .select("feature", "prob", F.col("x").cast("double").alias("value"), F.col("n").cast("long")))


def approx_quantiles(df: DataFrame, cols: list[str] | None = None,
                     probs: tuple[float, ...] = (0.5,),
                     accuracy: int = 1000) -> DataFrame:
    """Approximate lower quantiles: actual values whose rank is within about
    n/accuracy of ceil(p*n) (KLL sketches merged as a tree, see
    :func:`sketch_table`).  One row per (feature, prob) with value and n.
    """
    spark = df.sparkSession
    cols = numeric_columns(df) if cols is None else cols
    out_schema = "feature string, prob double, value double, n bigint"
    if not cols:
        return spark.createDataFrame([], out_schema)
    probs = [float(p) for p in probs]
    table = sketch_table(long_values(df, cols), ["feature"], kll_k(accuracy))
    per_feature = table.select("feature", "n", sketch_quantiles(F.col("s"), F.col("n"), probs).alias("qs"))
    got = per_feature.select("feature", "n", F.posexplode("qs").alias("i", "value"))
    wanted = spark.createDataFrame([(c, i, p) for c in cols for i, p in enumerate(probs)],
                                   "feature string, i int, prob double")
    return (wanted.join(got, ["feature", "i"], "left")
            .select("feature", "prob", "value", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
