"""Feature vectors: hashing every column of a row, then per-slot scaling.

Rows are hashed by ``FeatureHasher`` (MurmurHash3 x86 32-bit, seed 42,
non-negative modulo the vector size).  The spread of each slot is an ordinary
aggregation over the few entries that rows hold, so no task merges a
full-width buffer for every input partition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher, HashingTF
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions.columns import OUTLIER_FLAG, data_columns, q

NUM_FEATURES = 1 << 18


def hashable_columns(df: DataFrame) -> list[str]:
    """Columns the hasher takes: numeric, text and boolean ones.

    Dates and timestamps are left out; the bookkeeping outlier flag is
    never hashed.
    """
    keep = (T.NumericType, T.StringType, T.BooleanType)
    names = set(data_columns(df))
    return [f.name for f in df.schema.fields
            if f.name in names and f.name != OUTLIER_FLAG and isinstance(f.dataType, keep)]


def hash_features(df: DataFrame, cols: list[str] | None = None,
                  num_features: int = NUM_FEATURES, output_col: str = "features") -> DataFrame:
    """Add a sparse vector column hashing ``cols`` (default: all hashable).

    Numeric value v of column c adds v at slot h(c); text or boolean value v
    adds 1.0 at slot h(c + '=' + v); nulls add nothing; colliding terms add up.
    The hasher reads a dot in a name as a struct's field, so such names raise
    an error; hash them under another name.
    """
    cols = hashable_columns(df) if cols is None else cols
    dotted = [c for c in cols if "." in c]
    if dotted:
        raise ValueError(f"rename columns with a dot before hashing them: {dotted}")
    hasher = FeatureHasher(inputCols=cols, outputCol=output_col, numFeatures=num_features)
    out = hasher.transform(df)
    source = data_columns(df)
    return out.select(*source, output_col)


@dataclass(frozen=True)
class SlotScale:
    """Fitted per-slot sample standard deviations, to be applied to any rows."""

    std: DenseVector
    input_col: str = "features"
    output_col: str = "scaled"

    def stage(self) -> ElementwiseProduct:
        """The Spark ML stage that scales rows; save it to scale later ones."""
        factors = [0.0 if s == 0 else 1.0 / s for s in self.std]
        return ElementwiseProduct(scalingVec=DenseVector(factors), inputCol=self.input_col, outputCol=self.output_col)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.stage().transform(df)


def slot_deviations(df: DataFrame, input_col: str = "features") -> DataFrame:
    """``(slot, std)`` for every slot that some row's vector holds.

    Only the entries that rows hold are aggregated, keyed by slot and combined
    in each task; the absent ones of sparse vectors are then counted in as zeros.
    """
    entries = df.select(F.inline(_entries(q(input_col)))).where("slot is not null")
    return entries.groupBy("slot").agg(_deviation(F.lit(df.count())).alias("std"))


def _entries(vector: Column) -> Column:
    """Slots and values of a vector, which reads "(size,[slots],[values])" if it
    is sparse and "[values]" if it is dense."""
    text = vector.cast("string")
    parts = F.split(F.regexp_extract(text, r"^\(\d+,\[(.*)\]\)$", 1), r"\],\[")
    sparse = F.zip_with(F.split(parts[0], ","), F.split(F.get(parts, 1), ","), lambda slot, value: F.struct(
        slot.try_cast("int").alias("slot"), value.try_cast("double").alias("x")))
    dense = F.transform(F.split(F.regexp_replace(text, r"[\[\]]", ""), ","), lambda value, at: F.struct(
        at.alias("slot"), value.try_cast("double").alias("x")))
    return F.when(text.startswith("["), dense).otherwise(sparse)


def _deviation(rows: Column) -> Column:
    """Sample standard deviation of ``x`` over ``rows`` rows, absent ones as zeros."""
    held, mean = F.count("x"), F.avg("x")
    squares = F.var_pop("x") * held + mean * mean * held * (rows - held) / F.greatest(rows, F.lit(1))
    return F.sqrt(squares / F.greatest(rows - 1, F.lit(1)))


def fit_scaler(df: DataFrame, input_col: str = "features", output_col: str = "scaled") -> SlotScale:
    """Fit per-slot sample standard deviations (no centring).

    One number for each slot reaches the driver, however many rows there are.
    """
    first = df.select(input_col).where(q(input_col).isNotNull()).take(1)
    std = np.zeros(first[0][0].size if first else NUM_FEATURES)
    for slot, deviation in slot_deviations(df, input_col).toLocalIterator():
        std[slot] = deviation
    return SlotScale(DenseVector(std), input_col, output_col)


def scale_features(df: DataFrame, model: SlotScale | None = None,
                   input_col: str = "features", output_col: str = "scaled") -> tuple[DataFrame, SlotScale]:
    """Divide each slot by its fitted sample stddev (0.0 where it is 0).

    Returns the scaled rows and the fitted scale, which can be applied
    unchanged to rows that arrive later.
    """
    model = model or fit_scaler(df, input_col, output_col)
    return model.transform(df), model


# ----- many files at once -----------------------------------------------------------
def hash_cells(cells: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """The entries of every record's feature vector, for many files at once.

    ``cells(file_id, line_no, col_name, number, text)`` has one row per record
    and column: ``number`` is set for numeric cells, ``text`` for text and
    boolean ones, neither for a cell that adds nothing.  Slots are those of
    :func:`hash_features`, whatever the columns are called.  Returns file_id,
    line_no, slot, x; cells that add nothing leave one row with a null slot, so
    that no record is lost.
    """
    term = F.when(F.col("number").isNotNull(), F.col("col_name")).otherwise(F.concat("col_name", F.lit("="), "text"))
    terms = cells.withColumn("terms", F.array_compact(F.array(term)))
    hashed = HashingTF(inputCol="terms", outputCol="hashed", numFeatures=num_features).transform(terms)
    return (hashed.select("file_id", "line_no", F.get(_entries(F.col("hashed")), 0)["slot"].alias("slot"),
                          F.coalesce("number", F.lit(1.0)).alias("x"))
            .groupBy("file_id", "line_no", "slot").agg(F.sum("x").alias("x")))


def file_scales(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """``(file_id, slot, std)``: each file's own spread in the slots that it
    fills; ``rows(file_id, samples)`` tells how many records a file has."""
    held = entries.where("slot is not null").join(rows.select("file_id", "samples"), "file_id")
    return held.groupBy("file_id", "slot").agg(_deviation(F.first("samples")).alias("std"))


def file_vectors(entries: DataFrame, scales: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Entries put together as ``(file_id, line_no, features, scaled)``.

    A slot without spread, or without a fitted one, scales to 0.0.
    """
    scaled = F.when(F.coalesce("std", F.lit(0.0)) == 0, 0.0).otherwise(F.col("x") / F.col("std"))
    entry = F.when(F.col("slot").isNotNull(), F.struct("slot", "x", scaled.alias("scaled")))
    records = (entries.join(scales, ["file_id", "slot"], "left").groupBy("file_id", "line_no")
               .agg(F.sort_array(F.collect_list(entry)).alias("e")))
    return records.select("file_id", "line_no", _sparse(num_features, F.col("e.slot"), F.col("e.x")).alias("features"),
                          _sparse(num_features, F.col("e.slot"), F.col("e.scaled")).alias("scaled"))


def _sparse(size: int, slots: Column, values: Column) -> Column:
    """A sparse vector; Spark makes one out of columns only by reading its fields."""
    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"), slots.alias("indices"),
                      values.alias("values"))
    vector = T.StructType([T.StructField("v", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), vector)["v"]
