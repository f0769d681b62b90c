"""Column profiling of a wide table: shape, nulls, distinct values, types,
summary statistics and medians.

Each report is one aggregation over the table (one scan, with partial
aggregation on the map side; the full profile is three) turned into one row
per column with ``inline``; the number of Spark jobs does not grow with the
number of columns.  Exact distinct counts use Spark's multi-distinct rewrite (one
shuffle of (column, value) pairs after map-side de-duplication); the
approximate variants use HyperLogLog++ sketches and need no shuffle of
values at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions.columns import (
    data_columns, is_numeric, join_small, percent_text, q, text_number, type_name,
)
from tableprep.operators.quantiles import exact_quantiles, approx_quantiles

# Spelling of the logical type for low-cardinality text columns, as the
# stored profiles and pages use it.
CATEGORICAL = "categorial"
MAX_CATEGORIES = 500
# Median rank error allowed: one in a thousand values.
MEDIAN_ACCURACY = 1000
PROFILE_SCHEMA = ("feature string, type string, unique bigint, missing string, count bigint, "
                  "mean double, stddev double, min string, max string, median double, usage string")


def _fields(df: DataFrame, include_flag: bool = False) -> list[T.StructField]:
    names = set(data_columns(df, keep_flag=include_flag))
    return [f for f in df.schema.fields if f.name in names]


def _long(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def _null_flag(c: Column) -> Column:
    return F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def table_shape(df: DataFrame) -> DataFrame:
    """Rows (``samples``) and columns (``attributes``) of a table."""
    n_cols = len(data_columns(df))
    return df.agg(F.count(F.lit(1)).alias("samples")).select(
        "samples", F.lit(n_cols).cast("int").alias("attributes"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: feature, nulls (only SQL NULL), rows."""
    fields = _fields(df)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(q(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    return _long(agg, [F.struct(F.lit(f.name).alias("feature"), F.col(f"_n{i}").alias("nulls"),
                                F.col("_rows").alias("rows")) for i, f in enumerate(fields)])


def missing_report(df: DataFrame) -> DataFrame:
    """One row per column: feature, missing share as text with 4 decimals."""
    return null_counts(df).select("feature", percent_text(F.col("nulls"), F.col("rows")).alias("missing"))


def _exact_unique(c: Column) -> Column:
    """Distinct values with a null counting as one value: wrapping the value
    in a struct makes the null a value of its own, so no extra aggregate
    (and no extra group in Spark's multi-distinct rewrite) is needed."""
    return F.count_distinct(F.struct(c))


def unique_counts(df: DataFrame, method: str = "exact", rsd: float = 0.02) -> DataFrame:
    """Distinct values per column, a null counting as one value.

    ``method="exact"`` counts exactly (NaN counts as one value, strings
    compare exactly); ``method="approx"`` estimates with HyperLogLog++ at
    relative standard deviation ``rsd`` and adds 1 for a column with nulls.
    """
    fields = _fields(df)
    if method == "exact":
        exprs = [_exact_unique(q(f.name)).alias(f"_u{i}") for i, f in enumerate(fields)]
        name = "unique"
    elif method == "approx":
        exprs = [(F.approx_count_distinct(q(f.name), rsd) + _null_flag(q(f.name))).alias(f"_u{i}")
                 for i, f in enumerate(fields)]
        name = "unique_est"
    else:
        raise ValueError(f"unknown method {method!r}")
    agg = df.agg(*exprs)
    return _long(agg, [F.struct(F.lit(f.name).alias("feature"), F.col(f"_u{i}").cast("long").alias(name))
                       for i, f in enumerate(fields)])


def _logical_type(f: T.StructField, unique: Column, max_categories: int) -> Column:
    if isinstance(f.dataType, T.StringType):
        return F.when(unique < max_categories, F.lit(CATEGORICAL)).otherwise(F.lit(type_name(f.dataType)))
    return F.lit(type_name(f.dataType))


def column_types(df: DataFrame, method: str = "exact", max_categories: int = MAX_CATEGORIES,
                 rsd: float = 0.05, band: float = 0.3) -> DataFrame:
    """Logical type per column: ``categorial`` for text with few values.

    With ``method="approx"`` the distinct counts of text columns are first
    estimated (HyperLogLog++, ``rsd`` 5 %); only columns whose estimate lies
    within ``band`` of the threshold (six standard errors wide) are then
    counted exactly, so the tags equal the exact ones while most columns
    never shuffle their values.
    """
    fields = _fields(df)
    text = [f for f in fields if isinstance(f.dataType, T.StringType)]
    if method == "exact" or not text:
        exact = {f.name: _exact_unique(q(f.name)) for f in text}
        if not exact:
            return df.sparkSession.createDataFrame(
                [(f.name, type_name(f.dataType)) for f in fields], "feature string, type string")
        agg = df.agg(*[e.alias(f"_u{i}") for i, e in enumerate(exact.values())])
        idx = {name: i for i, name in enumerate(exact)}
        return _long(agg, [F.struct(F.lit(f.name).alias("feature"),
                                    (_logical_type(f, F.col(f"_u{idx[f.name]}"), max_categories)
                                     if f.name in idx else F.lit(type_name(f.dataType))).alias("type"))
                           for f in fields])
    if method != "approx":
        raise ValueError(f"unknown method {method!r}")
    est_row = df.agg(*[(F.approx_count_distinct(q(f.name), rsd) + _null_flag(q(f.name))).alias(f.name)
                       for f in text]).collect()[0]
    lo, hi = max_categories * (1 - band), max_categories * (1 + band)
    near = [f.name for f in text if lo <= est_row[f.name] <= hi]
    exact_vals: dict[str, int] = {}
    if near:
        ex = df.agg(*[_exact_unique(q(c)).alias(c) for c in near]).collect()[0]
        exact_vals = {c: ex[c] for c in near}
    rows = []
    for f in fields:
        if isinstance(f.dataType, T.StringType):
            u = exact_vals.get(f.name, est_row[f.name])
            rows.append((f.name, CATEGORICAL if u < max_categories else type_name(f.dataType)))
        else:
            rows.append((f.name, type_name(f.dataType)))
    return df.sparkSession.createDataFrame(rows, "feature string, type string")


def summary_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, max (doubles) of each numeric column.

    NaN propagates into mean and stddev and ranks above every number in
    min/max; stddev is null below two values.
    """
    fields = [f for f in _fields(df) if is_numeric(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "feature string, count bigint, mean double, stddev double, min double, max double")
    exprs = []
    for i, f in enumerate(fields):
        d = q(f.name).cast("double")
        exprs.append(F.struct(F.lit(f.name).alias("feature"), F.count(d).alias("count"),
                              F.avg(d).alias("mean"), F.stddev_samp(d).alias("stddev"),
                              F.min(d).alias("min"), F.max(d).alias("max")).alias(f"_s{i}"))
    agg = df.agg(*exprs)
    return _long(agg, [F.col(f"_s{i}") for i in range(len(fields))])


def summary_strings(df: DataFrame) -> DataFrame:
    """count, min, max (code point order) of each text column, plus mean and
    stddev over the values that read as decimal numbers after trimming."""
    fields = [f for f in _fields(df) if isinstance(f.dataType, T.StringType)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "feature string, count bigint, mean double, stddev double, min string, max string")
    exprs = []
    for i, f in enumerate(fields):
        c = q(f.name)
        num = text_number(c)
        exprs.append(F.struct(F.lit(f.name).alias("feature"), F.count(c).alias("count"),
                              F.avg(num).alias("mean"), F.stddev_samp(num).alias("stddev"),
                              F.min(c).alias("min"), F.max(c).alias("max")).alias(f"_s{i}"))
    agg = df.agg(*exprs)
    return _long(agg, [F.col(f"_s{i}") for i in range(len(fields))])


def summary_stats(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min, max of numeric and text columns in one
    table (min and max as text), like Spark's own summary of a table."""
    num = summary_numeric(df).select("feature", "count", "mean", "stddev",
                                     F.col("min").cast("string").alias("min"),
                                     F.col("max").cast("string").alias("max"))
    return num.unionByName(summary_strings(df))


def medians(df: DataFrame, method: str = "exact", accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Lower median of each numeric column (an actual value, no interpolation).

    ``exact`` selects the value exactly (see :mod:`quantiles`); ``approx``
    uses a quantile sketch whose rank error is at most n/accuracy.
    """
    cols = [f.name for f in _fields(df) if is_numeric(f.dataType)]
    if method == "exact":
        qdf = exact_quantiles(df, cols, (0.5,))
        return qdf.select("feature", F.col("value").alias("median"))
    qdf = approx_quantiles(df, cols, (0.5,), accuracy)
    return qdf.select("feature", F.col("value").alias("median_est"))


def _stat_aggs(f: T.StructField, i: int) -> list[Column]:
    """Non-distinct aggregates of one column (one scan, map-side partial)."""
    c = q(f.name)
    dt = f.dataType
    aggs = [
        F.count(c).alias(f"_c{i}"),
        F.count_if(c.isNull()).alias(f"_z{i}"),
        F.min(c).cast("string").alias(f"_lo{i}"),
        F.max(c).cast("string").alias(f"_hi{i}"),
    ]
    none = F.lit(None).cast("double")
    if is_numeric(dt):
        d = c.cast("double")
        aggs += [F.avg(d).alias(f"_m{i}"), F.stddev_samp(d).alias(f"_s{i}")]
    elif isinstance(dt, T.StringType):
        num = text_number(c)
        aggs += [F.avg(num).alias(f"_m{i}"), F.stddev_samp(num).alias(f"_s{i}")]
    else:
        aggs += [none.alias(f"_m{i}"), none.alias(f"_s{i}")]
    return aggs


def profile(df: DataFrame, types: dict[str, str] | None = None, unique_adjust: int = 0,
            max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Full profile: one row per column with the fields of ``PROFILE_SCHEMA``.

    Three aggregations: one scan for counts, nulls, min/max and
    mean/stddev; the exact distinct counts (Spark's multi-distinct rewrite);
    and the medians from KLL sketches merged as a tree (see
    :func:`quantiles.sketch_table`).  Keeping sketches out of the distinct
    aggregation matters: inside it a sketch would be built per distinct
    value.  The results are joined on the column name.

    ``types`` keeps given logical types (a frozen profile keeps the types of
    the first profile); ``unique_adjust`` is added to every distinct count
    (-1 for files read without a header line, as the stored profiles do).
    """
    fields = _fields(df)
    if not fields:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs += _stat_aggs(f, i)
    stats = _long(df.agg(*aggs), [F.struct(
        F.lit(i).alias("pos"), F.lit(f.name).alias("feature"),
        F.col(f"_z{i}").alias("nulls"), F.col("_rows").alias("rows"),
        F.col(f"_c{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
        F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"),
        F.col(f"_hi{i}").alias("max"))
        for i, f in enumerate(fields)])
    distinct = _long(df.agg(*[_exact_unique(q(f.name)).alias(f"_d{i}") for i, f in enumerate(fields)]),
                     [F.struct(F.lit(i).alias("pos"), F.col(f"_d{i}").alias("distinct"))
                      for i in range(len(fields))])
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    med = (approx_quantiles(df, numeric, (0.5,), MEDIAN_ACCURACY)
           .select("feature", F.col("value").alias("_median")))
    joined = (stats.join(distinct, "pos").join(med, "feature", "left")
              .withColumnRenamed("_median", "median"))
    unique_raw = F.col("distinct")
    logical = F.lit(None).cast("string")
    for i, f in enumerate(fields):
        if types and f.name in types:
            t = F.lit(types[f.name])
        else:
            t = _logical_type(f, unique_raw, max_categories)
        logical = F.when(F.col("pos") == i, t).otherwise(logical)
    return joined.select(
        "feature", logical.alias("type"),
        (unique_raw + F.lit(unique_adjust)).cast("long").alias("unique"),
        percent_text(F.col("nulls"), F.col("rows")).alias("missing"),
        "count", "mean", "stddev", "min", "max", "median", F.lit("").alias("usage"))


def annotate_usage(prof: DataFrame, usage: DataFrame) -> DataFrame:
    """Attach usage tags (``feature, usage``) to profile rows by column name.

    The tag table holds about one row per column of one table; it is
    broadcast after its size is checked.  Columns without a tag (or with a
    null tag) get ''.  Tags naming no column are ignored.
    """
    tags = usage.select("feature", F.col("usage").alias("_tag")).dropDuplicates(["feature"])
    return (join_small(prof, tags, "feature", "left")
            .withColumn("usage", F.coalesce(F.col("_tag"), F.lit("")))
            .drop("_tag")
            .select(*prof.columns))


def freeze_profile(df: DataFrame, base_profile: DataFrame, usage: DataFrame) -> DataFrame:
    """A frozen profile: statistics recomputed on the current table, the
    logical types kept from the first profile, and the user's usage tags."""
    types = {r["feature"]: r["type"] for r in base_profile.select("feature", "type").collect()}
    return annotate_usage(profile(df, types=types), usage)
