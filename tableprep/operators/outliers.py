"""Outliers by the interquartile rule.

Fences per numeric column are ``q1 - k*iqr`` and ``q3 + k*iqr`` (k = 1.5).
The quartiles are exact by default (see :mod:`quantiles`) or taken from a
quantile sketch at a chosen rank error.  Fences are a handful of numbers per
column, so they enter the row-wise plan as literals: the flagging is then a
narrow projection inside one whole-stage-codegen span, with no join and no
shuffle, however large the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import OUTLIER_FLAG, data_columns, numeric_columns, q
from tableprep.operators.quantiles import approx_quantiles, exact_quantiles

IQR_FACTOR = 1.5
APPROX_ACCURACY = 100  # rank error at most 1 % of n, inside a 5 % allowance


@dataclass(frozen=True)
class Fence:
    feature: str
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None or self.q3 is None else self.q3 - self.q1

    def lower(self, k: float = IQR_FACTOR) -> float | None:
        return None if self.iqr is None else self.q1 - k * self.iqr

    def upper(self, k: float = IQR_FACTOR) -> float | None:
        return None if self.iqr is None else self.q3 + k * self.iqr


def quartiles(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """First and third quartile (actual values) per numeric column, with n."""
    cols = numeric_columns(df) if cols is None else cols
    if method == "exact":
        qdf = exact_quantiles(df, cols, (0.25, 0.75))
    else:
        qdf = approx_quantiles(df, cols, (0.25, 0.75), accuracy)
    return (qdf.groupBy("feature")
            .agg(F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
                 F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
                 F.max("n").alias("n")))


def fences(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
           accuracy: int = APPROX_ACCURACY) -> list[Fence]:
    """Quartiles per column, gathered on the driver (a few numbers per column)."""
    cols = numeric_columns(df) if cols is None else cols
    got = {r["feature"]: r for r in quartiles(df, cols, method, accuracy).collect()}
    return [Fence(c, got[c]["q1"] if c in got else None, got[c]["q3"] if c in got else None)
            for c in cols]


def iqr_bounds(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
               k: float = IQR_FACTOR, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per numeric column: feature, q1, q3, iqr, lower, upper."""
    qs = quartiles(df, cols, method, accuracy)
    iqr = F.col("q3") - F.col("q1")
    return qs.select("feature", "q1", "q3", iqr.alias("iqr"),
                     (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                     (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def _flag(c: str, fence: Fence, k: float) -> Column:
    lo, hi = fence.lower(k), fence.upper(k)
    if lo is None or hi is None:
        return F.lit(False)
    d = q(c).cast("double")
    # a fence between infinities is no number; Spark would sort it above all values
    outside = F.lit(False) if math.isnan(lo) else (d < F.lit(lo)) | (d > F.lit(hi))
    return F.when(d.isNull() | F.isnan(d), F.lit(False)).otherwise(outside)


def apply_fences(df: DataFrame, fence_list: list[Fence], k: float = IQR_FACTOR,
                 keep_row_flag: bool = True) -> DataFrame:
    """Source columns, then ``<c>_o`` per fenced column and ``is_outlier``."""
    src = data_columns(df)
    flags = [_flag(f.feature, f, k).alias(f"{f.feature}_o") for f in fence_list]
    out = df.select(*[q(c) for c in src], *flags)
    if keep_row_flag:
        any_flag = F.lit(False)
        for f in fence_list:
            any_flag = any_flag | q(f"{f.feature}_o")
        out = out.withColumn(OUTLIER_FLAG, any_flag)
    return out


def outlier_flags(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
                  k: float = IQR_FACTOR, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Every row with per-column flags ``<c>_o`` and the row flag ``is_outlier``.

    A null or NaN value is never an outlier; a value on a fence is not one.
    Existing ``is_outlier`` values are ignored and recomputed.
    """
    return apply_fences(df, fences(df, cols, method, accuracy), k)


def outlier_rows(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
                 k: float = IQR_FACTOR, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Flagged rows only: source columns and per-column flags."""
    flagged = outlier_flags(df, cols, method, k, accuracy)
    return flagged.where(F.col(OUTLIER_FLAG)).drop(OUTLIER_FLAG)


def with_outlier_flag(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
                      k: float = IQR_FACTOR, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Source columns plus a recomputed, never-null ``is_outlier`` column."""
    flagged = outlier_flags(df, cols, method, k, accuracy)
    return flagged.select(*[q(c) for c in data_columns(df)], F.col(OUTLIER_FLAG))


def drop_outliers(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
                  k: float = IQR_FACTOR, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Rows not flagged, source columns only (flags are recomputed first)."""
    flagged = outlier_flags(df, cols, method, k, accuracy)
    return flagged.where(~F.col(OUTLIER_FLAG)).select(*[q(c) for c in data_columns(df)])


def outlier_share(df: DataFrame, cols: list[str] | None = None, method: str = "exact",
                  k: float = IQR_FACTOR) -> DataFrame:
    """Per numeric column: flagged, below, above, rows; plus a '*' row for
    rows flagged in any column.  One aggregation over the table."""
    fence_list = fences(df, cols, method)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    any_flag = F.lit(False)
    for i, f in enumerate(fence_list):
        flag = _flag(f.feature, f, k)
        any_flag = any_flag | flag
        d = q(f.feature).cast("double")
        lo, hi = f.lower(k), f.upper(k)
        below = F.lit(False) if lo is None or math.isnan(lo) else (d < F.lit(lo)) & ~F.isnan(d)
        above = F.lit(False) if hi is None or math.isnan(hi) else (d > F.lit(hi)) & ~F.isnan(d)
        aggs += [F.count_if(flag).alias(f"_f{i}"),
                 F.count_if(F.coalesce(below, F.lit(False))).alias(f"_b{i}"),
                 F.count_if(F.coalesce(above, F.lit(False))).alias(f"_a{i}")]
    aggs.append(F.count_if(any_flag).alias("_any"))
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(f.feature).alias("feature"), F.col(f"_f{i}").alias("flagged"),
                     F.col(f"_b{i}").alias("below"), F.col(f"_a{i}").alias("above"),
                     F.col("_rows").alias("rows"))
            for i, f in enumerate(fence_list)]
    rows.append(F.struct(F.lit("*").alias("feature"), F.col("_any").alias("flagged"),
                         F.lit(None).cast("long").alias("below"), F.lit(None).cast("long").alias("above"),
                         F.col("_rows").alias("rows")))
    return agg.select(F.inline(F.array(*rows)))
