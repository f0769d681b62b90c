"""Reading comma-separated files with Spark's CSV reader.

``read_csv(spark, path, header=True | False | "auto")`` loads a file (or a
folder of files with one layout) with inferred types.  With ``"auto"`` the
header is decided by the same vote the upload jobs use: the file is first
read as text cells, each column whose body (all lines but the first) has a
non-text type votes +1 when the first line's cell does not read as that
type and -1 when it does; a positive sum means a header.  The vote is one
aggregation over the file; only two small rows per column reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions import cells as C
from tableprep.functions.columns import q

_FLAGS = ("int", "bigint", "decimal", "double", "boolean", "date", "timestamp")


def header_vote(spark: SparkSession, path: str, sep: str = ",") -> int:
    """The header vote of a file read as text cells (see module doc)."""
    raw = spark.read.csv(path, header=False, inferSchema=False, sep=sep, escape='"')
    cols = raw.columns
    if not cols:
        return 0
    # every file of a folder begins with its own first line
    ordered = raw.select("*", F.monotonically_increasing_id().alias("_pos"), F.col("_metadata.file_path").alias("_file"))
    firsts = ordered.groupBy("_file").agg(F.min("_pos").alias("_first"))
    ordered = ordered.join(firsts, "_file")
    is_first = F.col("_pos") == F.col("_first")
    # one row per cell, whose type is tested once, instead of hundreds of aggregates
    # over whole rows, which Spark does not compile
    cells = ordered.select(is_first.alias("is_first"), F.posexplode(F.array(*[q(c) for c in cols])).alias("i", "raw"))
    cells = cells.select("is_first", "i", F.nullif(F.trim("raw"), F.lit("")).alias("v")).where("v is not null")
    flags = C.type_flags(F.col("v"))
    tested = cells.select("is_first", "i", *[flags[t].alias(t) for t in _FLAGS],
                          F.when(flags["decimal"] | F.col("is_first"), C.digits(F.col("v"))).alias("digits"))
    found = {(r["i"], r["is_first"]): r for r in tested.groupBy("i", "is_first").agg(
        *[F.bool_and(t).alias(t) for t in _FLAGS], F.max("digits").alias("digits")).collect()}
    vote = 0
    for i in range(len(cols)):
        body, head = found.get((i, False)), found.get((i, True))
        if body is None or head is None:
            continue
        kind = next((t for t in _FLAGS if body[t]), None)
        if kind is None:
            continue
        reads = head[kind] and (kind != "decimal" or head["digits"] <= body["digits"])
        vote += -1 if reads else 1
    return vote


def read_csv(spark: SparkSession, path: str, header: bool | str = True, sep: str = ",",
             schema=None) -> DataFrame:
    """Load comma-separated text with inferred (or given) column types.

    ``header=True``: the first line of every file names the columns; ``False``:
    columns are ``_c0, _c1, ...``; ``"auto"``: decided by :func:`header_vote`.
    A given ``schema`` names and types the columns by their position.  Quotes
    inside quoted cells are doubled.  Texts lose blanks at both ends, and empty
    ones are null.
    """
    if header == "auto":
        header = header_vote(spark, path, sep) > 0
    reader = spark.read.option("header", bool(header)).option("sep", sep).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*[F.nullif(F.trim(q(f.name)), F.lit("")).alias(f.name) if f.dataType == T.StringType() else q(f.name)
                       for f in df.schema])


def read_csv_folders(spark: SparkSession, folders: list[str], schema: T.StructType, sep: str = ",") -> DataFrame:
    """The records of several folders with the same columns.

    Whether files begin with a header line is decided once for each folder, from
    its content, and told in ``has_header``.
    """
    found = []
    for folder in folders:
        header = header_vote(spark, folder, sep) > 0
        found.append(read_csv(spark, folder, header, sep, schema).select(F.lit(header).alias("has_header"), "*"))
    return reduce(DataFrame.unionByName, found)
