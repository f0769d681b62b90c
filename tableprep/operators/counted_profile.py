"""Profiles of uploaded files from how often each text stands in each column.

Header, types and every figure of a profile follow from three things: the first
usable line of a file, its number of usable lines, and the count of each distinct
text in each column.  Such counts can be added up, so a profile is kept current by
adding the counts of new lines to stored ones, without reading old lines again.

A count table has one row for each file and one for each of its distinct cell
texts: ``col_index`` is -1 for the file itself, whose ``copies`` are its usable
lines and whose ``first`` is the first of them; nulls are what is missing to
the number of lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions import cells as C
from tableprep.functions.columns import percent_text, text_number
from tableprep.operators.cell_profile import (UPLOAD_PROFILE_COLUMNS, is_numeric_type, logical_type, numeric_value,
                                               typed_text)
from tableprep.operators.profile import MAX_CATEGORIES
from tableprep.operators.quantiles import grouped_exact_quantiles
from tableprep.session import cut_lineage, shuffled
from tableprep.sources.uploads import VOTE, Uploads, line_states, with_column_facts

COUNTS = ("file_id bigint, col_index int, value string, copies bigint, "
          "first struct<line_no: bigint, cells: array<string>>")
WHOLE_FILE = -1


def count_cells(lines: DataFrame) -> DataFrame:
    """The count table of lines without copies."""
    split = line_states(lines).select("file_id", "line_no", "state", F.when(
        F.col("state") == "ok", C.split_cells(F.col("text"))).alias("cells"))
    file_row = F.struct(F.lit(WHOLE_FILE).alias("col_index"), F.lit(None).cast("string").alias("value"),
                        F.when(F.col("state") == "ok", 1).otherwise(0).alias("copies"),
                        F.when(F.col("state") == "ok", F.struct("line_no", "cells")).alias("first"))
    cell_rows = F.transform("cells", lambda cell, at: F.struct(
        at.alias("col_index"), cell.alias("value"), F.lit(1).alias("copies"),
        F.lit(None).cast("struct<line_no: bigint, cells: array<string>>").alias("first")))
    rows = split.select("file_id", F.inline(F.concat(F.array(file_row), F.coalesce(cell_rows, F.array()))))
    return add_up(rows.where((F.col("col_index") == WHOLE_FILE) | F.col("value").isNotNull()))


def add_up(counts: DataFrame) -> DataFrame:
    """One count table from the rows of several."""
    return (counts.groupBy("file_id", "col_index", "value")
            .agg(F.sum("copies").cast("bigint").alias("copies"), F.min("first").alias("first")))


class CountedUploads(Uploads):
    """Uploads known by a count table: header, columns, types and shapes, as
    :class:`Uploads` finds them, but no records."""

    def __init__(self, counts: DataFrame):
        self.mode = VOTE
        self._files = counts.where(F.col("col_index") == WHOLE_FILE)
        self._values = counts.where(F.col("col_index") != WHOLE_FILE).select("file_id", "col_index", "value", "copies")

    @cached_property
    def heads(self) -> DataFrame:
        return cut_lineage(self._files.where("first is not null").select(
            "file_id", F.col("first.line_no").alias("first_no"), F.col("first.cells").alias("head_cells"),
            F.size("first.cells").alias("k")), "first-lines")

    def _files_seen(self) -> DataFrame:
        return self._files.select("file_id")

    @cached_property
    def _body(self) -> DataFrame:
        """Distinct texts with their counts in all lines and in those after the
        first; columns beyond the first line's are left out."""
        heads = self.heads.select("file_id", F.posexplode("head_cells").alias("col_index", "head"))
        heads = heads.select("file_id", F.col("col_index").cast("int"), "head")
        values = with_column_facts(self._values.withColumn("line_no", F.xxhash64("value")), heads)
        return values.withColumn("after_first", F.col("copies") - F.when(F.col("value") == F.col("head"), 1).otherwise(0))

    def _cells_seen(self) -> DataFrame:
        first = self.heads.select("file_id", F.lit(True).alias("is_first"), F.posexplode("head_cells").alias("col_index", "value"))
        later = self._body.where("after_first > 0").select("file_id", F.lit(False).alias("is_first"), "col_index", "value")
        return later.unionByName(first)

    def shapes(self) -> DataFrame:
        lines = self._files.select("file_id", F.col("copies").alias("lines"))
        return (self.votes.join(lines, "file_id").join(self.heads.select("file_id", "k"), "file_id", "left").select(
            "file_id", "has_header", (F.col("lines") - F.col("has_header").cast("int")).alias("samples"),
            F.coalesce("k", F.lit(0)).alias("attributes")))

    def typed_values(self) -> DataFrame:
        """Distinct texts of all records with their column's type, the typed
        value and their number of copies."""
        columns = self.columns().join(self.votes.select("file_id", "has_header"), "file_id")
        typed = with_column_facts(self._body, columns)
        copies = F.when(F.col("has_header"), F.col("after_first")).otherwise(F.col("copies"))
        return typed.select("file_id", "col_index", "type", C.typed_cell(F.col("value"), F.col("type")).alias("typed"),
                            copies.alias("copies")).where("copies > 0")


def counted_profile(uploads: CountedUploads, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """The profile of every column of every file, equal to that of its records
    (see :func:`tableprep.operators.cell_profile.cell_profile`)."""
    key = ["file_id", "col_index"]
    number = F.when(is_numeric_type(), numeric_value(F.col("typed"))).otherwise(text_number(F.col("typed.str")))
    values = cut_lineage(uploads.typed_values().groupBy(*key, "type", "typed").agg(F.sum("copies").alias("copies"))
                         .withColumn("x", number), "typed-values")
    counted = F.when(F.col("x").isNotNull(), F.col("copies"))
    stats = cut_lineage(values.groupBy(*key).agg(
        F.sum("copies").alias("count"), F.count("*").alias("distinct"), F.min("typed").alias("lo"), F.max("typed").alias("hi"),
        F.sum(counted).alias("numbers"), (F.sum(F.col("x") * counted) / F.sum(counted)).alias("mean")), "column-sums")
    away = with_column_facts(values.withColumn("line_no", F.xxhash64("typed")), stats.select(*key, "mean"))
    squares = away.groupBy(*key).agg(F.sum(F.pow(F.col("x") - F.col("mean"), 2) * F.col("copies")).alias("squares"))
    medians = grouped_exact_quantiles(values.where(is_numeric_type() & ~F.isnan("x")).select(
        F.concat_ws(":", *key).alias("feature"), "x", "copies")).select(
        F.split("feature", ":")[0].cast("bigint").alias("file_id"), F.split("feature", ":")[1].cast("int").alias("col_index"),
        F.col("value").alias("median"))
    shapes = uploads.shapes()
    found = (uploads.columns().join(shapes, "file_id").join(shuffled(stats), key, "left")
             .join(shuffled(squares), key, "left").join(shuffled(medians), key, "left").fillna(0, ["count", "distinct"]))
    nulls = F.col("samples") - F.col("count")
    distinct = F.col("distinct") + (nulls > 0).cast("int")
    return found.where("samples > 0").select(
        *key, F.col("col_name").alias("feature"), logical_type(distinct, max_categories).alias("type"),
        (distinct - (~F.col("has_header")).cast("int")).cast("bigint").alias("unique"),
        percent_text(nulls, F.col("samples")).alias("missing"), F.col("count").cast("bigint"), "mean",
        F.when(F.col("numbers") > 1, F.sqrt(F.col("squares") / (F.col("numbers") - 1))).alias("stddev"),
        typed_text(F.col("lo")).alias("min"), typed_text(F.col("hi")).alias("max"), "median", F.lit("").alias("usage"),
        F.col("samples").cast("bigint"), F.col("attributes").cast("int")).select(*UPLOAD_PROFILE_COLUMNS)
