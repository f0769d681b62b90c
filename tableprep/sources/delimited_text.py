"""Reading delimited text whose separator and quote sign are unknown.

Quoted cells may run over several lines, also from one part of a file to the next:
Spark deals large files to many tasks, and no task sees where a quote was opened
before its part.  Whether a line begins inside a quote follows from the number of
quote signs before it, so each part is counted, the counts are added up over the
parts of a file, and lines are joined to records wherever they lie.

The quote sign is the one that stands beside separators most often.  The separator
is the one that splits the records most evenly, quoted text left aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions.columns import q
from tableprep.session import cut_lineage

SEPARATORS = [",", ";", "\t", "|"]
QUOTES = ['"', "'"]


def _occurrences(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the part of the file it was read in, and a number
    that ascends within the part."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return cut_lineage(lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), F.regexp_replace("value", r"\r\z", "").alias("text")), "text-lines")


def find_quote(lines: DataFrame) -> str:
    """The quote sign that stands beside a separator most often."""
    beside = "[" + "".join(SEPARATORS) + "]"
    found = lines.agg(*[F.sum(F.regexp_count("text", F.lit(f"(?<={beside}){sign}|{sign}(?={beside})"))) for sign in QUOTES]).first()
    return max(zip(QUOTES, found), key=lambda pair: pair[1] or 0)[0]


def joined_records(lines: DataFrame, quote: str) -> DataFrame:
    """``(text, first)`` for every record: its lines joined, and whether its file
    begins with it.  Blank lines between records are left out.  A quote that is never
    closed runs to the end of its file."""
    quotes = _occurrences(F.col("text"), quote)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum(quotes).alias("quotes"))
    parts = cut_lineage(parts.select("file", "part", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("opened")), "file-parts")
    order = Window.partitionBy("file", "part").orderBy("line")
    before = F.coalesce(F.sum(quotes).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("opened")
    placed = (lines.join(parts, ["file", "part"]).withColumn("starts", before % 2 == 0)
              .withColumn("whole", F.col("starts") & (quotes % 2 == 0))
              .withColumn("first", (F.col("part") == 0) & (F.row_number().over(order) == 1))
              .withColumn("start", F.last(F.when(F.col("starts"), F.col("line")), ignorenulls=True).over(
                  order.rowsBetween(Window.unboundedPreceding, 0))))
    placed = cut_lineage(placed, "placed-lines")
    # lines before a part's first start belong to the last record of the parts before
    last = placed.groupBy("file", "part").agg(F.max("start").alias("last"))
    last = last.select("file", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    pieces = (placed.where("not whole").join(last, ["file", "part"]).groupBy(F.coalesce("start", "carried").alias("start"))
              .agg(F.sort_array(F.collect_list(F.struct("part", "line", "text"))).alias("pieces"), F.max("first").alias("first")))
    return (placed.where("whole and text <> ''").select("text", "first")
            .unionByName(pieces.select(F.array_join("pieces.text", "\n").alias("text"), "first")))


def find_separator(records: DataFrame, quote: str) -> str:
    """The separator with which most records have equally many cells; among equals
    the one that gives more cells, a comma if there is none."""
    bare = F.regexp_replace("text", f"{quote}[^{quote}]*+{quote}", "")
    counts = records.select(bare.alias("bare")).select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("separator"), _occurrences(F.col("bare"), s).alias("times")) for s in SEPARATORS])))
    best = (counts.where("times > 0").groupBy("separator", "times").agg(F.count("*").alias("records"))
            .agg(F.max_by("separator", F.struct("records", "times"))).first()[0])
    return best or ","


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The records of a file, or of a folder of files with the same columns.

    Every file begins with the names of its columns.  ``schema`` names and types the
    columns by their position; without one they are texts under the names found.  A
    quote sign inside quoted text is doubled.  Empty cells and unreadable values are
    null; blanks and line ends in texts stay.  The column ``separator`` tells what was
    found; a column of that name in the file follows it.
    """
    lines = text_lines(spark, path)
    quote = find_quote(lines)
    records = cut_lineage(joined_records(lines, quote), "text-records")
    separator = find_separator(records, quote)
    options = {"sep": separator, "quote": quote, "escape": quote}

    def cells(rows: DataFrame, width: int) -> DataFrame:
        fields = ", ".join(f"_{i} string" for i in range(width))
        return rows.select(F.from_csv("text", fields, options).alias("cells"))

    if schema is None:
        head = records.where("first").select("text", (_occurrences(F.col("text"), separator) + 1).alias("width")).first()
        names = [n or f"_c{i}" for i, n in enumerate(cells(spark.createDataFrame([head]), head["width"]).first()[0])] if head else []
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    found = cells(records.where("not first"), max(len(schema), 1))
    return found.select(F.lit(separator).alias("separator"), *[
        F.nullif(q("cells")[f"_{i}"], F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
