"""Uploaded comma-separated files, read from their raw lines.

Uploads arrive as one row per physical line (``file_id, line_no, line,
received_at``), possibly delivered more than once and out of order.  This
module turns them into records and typed cells with Spark jobs only:

* copies of a line (same ``file_id, line_no``) are merged by a hash
  aggregation keyed by the line, which is unique, so a file that holds a
  large share of all lines never becomes one hot key;
* a line is split into cells with a Java regular expression and cleaned
  with higher-order array functions (no Python per line);
* per-file facts (first line, column count, header vote, column types) are
  small aggregates with one row per file; lines meet them before they are
  split into cells, by a broadcast when all facts together are small and by
  a shuffle that deals out large files otherwise;
* types are inferred the way Spark's CSV reader infers them, as one
  aggregation of per-cell predicates keyed by (file, column).

The long cell table (one row per record and column) is the common input of
the scans, the type inference, the profiles and the typed working tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions import cells as C
from tableprep.functions.columns import OUTLIER_FLAG
from tableprep.session import cut_lineage, shuffled

HEADER = "header"
NO_HEADER = "noheader"
VOTE = "vote"
# Bytes of text up to which the facts of all files are sent whole to every task.
SMALL_FACTS = 64 << 20
# Lines that one task frees of copies.
LINES_TOGETHER = 100_000
# Following lines of a file that stay together when lines are dealt out.
RUN_OF_LINES = 5_000
# Lines of one file that meet its facts in one task, where facts are not sent to all.
FILE_PART = 500_000


# ----- lines ------------------------------------------------------------------
def unique_lines(lines: DataFrame) -> DataFrame:
    """Each (file_id, line_no) once, keeping its earliest arrival.

    Copies of a line carry the same text, so the text is part of the key:
    the aggregation buffer stays fixed-width (a hash aggregation instead of a
    sort-based one).  Few lines have copies, so lines are dealt out before they
    are combined, about as many to each task however large the input is.  Lines that
    follow each other stay together: they are much alike, so all that is later
    shuffled or written compresses better.
    """
    tasks = max(lines.count() // LINES_TOGETHER, lines.sparkSession.sparkContext.defaultParallelism)
    return (lines.withColumn("_run", F.floor(F.col("line_no") / RUN_OF_LINES)).repartition(tasks, "file_id", "_run")
            .groupBy("file_id", "_run", "line_no", "line").agg(F.min("received_at").alias("received_at")).drop("_run"))


def line_states(lines: DataFrame) -> DataFrame:
    """Lines with their text (one trailing carriage return removed) and state:
    'blank', 'unclosed_quote' (odd number of double quotes) or 'ok'.  Cheap:
    no splitting yet."""
    text = C.strip_cr(F.col("line"))
    state = (F.when(text == "", F.lit("blank"))
             .when(C.has_unclosed_quote(text), F.lit("unclosed_quote"))
             .otherwise(F.lit("ok")))
    return lines.select("file_id", "line_no", "line", "received_at", text.alias("text"), state.alias("state"))


def _cells_of(df: DataFrame) -> Column:
    """Cells of a line: stored ones when present, else split now."""
    return F.col("cells") if "cells" in df.columns else C.split_cells(F.col("text"))


def with_file_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """``lines`` joined to ``facts``, which has one row per file.

    Small facts are sent to every task, so that no line is moved.  Otherwise
    lines and facts are shuffled by file, and a file of many lines is dealt to
    several tasks.  ``facts`` is read twice.
    """
    size = facts.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= SMALL_FACTS:
        return lines.join(F.broadcast(facts), "file_id")
    large = cut_lineage(lines.groupBy("file_id").agg(F.count("*").alias("_parts")).where(F.col("_parts") > FILE_PART)
                        .withColumn("_parts", F.ceil(F.col("_parts") / FILE_PART)), "large-files")
    parts = F.coalesce("_parts", F.lit(1))
    dealt = lines.join(F.broadcast(large), "file_id", "left").withColumn("_part", F.pmod("line_no", parts)).drop("_parts")
    copied = facts.join(F.broadcast(large), "file_id", "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    return dealt.join(shuffled(copied), ["file_id", "_part"]).drop("_part")


def by_position(facts: DataFrame, name: str) -> DataFrame:
    """Facts with one row per file and column as one row per file: the array
    ``name`` has those of column i at place i, or null."""
    fields = [c for c in facts.columns if c not in ("file_id", "col_index")]
    column = F.struct(F.col("col_index").cast("int").alias("at"), F.struct(*fields).alias("facts"))
    held = facts.groupBy("file_id").agg(F.map_from_entries(F.collect_list(column)).alias("_held"))
    places = F.sequence(F.lit(0), F.array_max(F.map_keys("_held")))
    return held.select("file_id", F.transform(places, lambda at: F.col("_held")[at]).alias(name))


def with_column_facts(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """The same for ``facts`` with one row per file and column."""
    found = F.get("_columns", F.col("col_index"))
    fields = [c for c in facts.columns if c not in ("file_id", "col_index")]
    return (with_file_facts(cells, cut_lineage(by_position(facts, "_columns"), "facts-by-file")).where(found.isNotNull())
            .select(*[F.col(c) for c in cells.columns], *[found[c].alias(c) for c in fields]))


def first_lines(parsed: DataFrame) -> DataFrame:
    """Per file: the first usable line (number, cells) and column count k.

    Only the first lines are split here: the filter on the line number runs
    before the split.  Copies of a first line count once.
    """
    ok = parsed.where(F.col("state") == "ok")
    first = cut_lineage(ok.groupBy("file_id").agg(F.min("line_no").alias("first_no")), "first-numbers")
    heads = with_file_facts(ok, first).where(F.col("line_no") == F.col("first_no"))
    return (heads.select("file_id", "first_no", _cells_of(heads).alias("head_cells"))
            .dropDuplicates(["file_id"]).withColumn("k", F.size("head_cells")))


def padded_cells(cells: Column, k: Column) -> Column:
    """The first k cells, missing ones null.  ``cells`` appears once, so the
    split that produces it runs once per line (not once per cell)."""
    return F.slice(F.concat(cells, F.array_repeat(F.lit(None).cast("string"), k)), 1, k)


def all_cells(parsed: DataFrame, heads: DataFrame) -> DataFrame:
    """Every usable line split into k cells, with ``is_first`` marking the
    file's first usable line: file_id, line_no, is_first, col_index, value.

    Raw cells are exploded first and cleaned afterwards, as ordinary
    (code-generated) column expressions.
    """
    ok = parsed.where(F.col("state") == "ok")
    joined = with_file_facts(ok, heads.select("file_id", "first_no", "k"))
    stored = "cells" in ok.columns
    source = F.col("cells") if stored else C.raw_cells(F.col("text"))
    exploded = joined.select("file_id", "line_no", (F.col("line_no") == F.col("first_no")).alias("is_first"),
                             F.posexplode(padded_cells(source, F.col("k"))).alias("col_index", "raw"))
    value = F.col("raw") if stored else C.clean_cell(F.col("raw"))
    return exploded.select("file_id", "line_no", "is_first", F.col("col_index").cast("int"), value.alias("value"))


# ----- type inference ---------------------------------------------------------------
FLAG_NAMES = ("int", "bigint", "decimal", "double", "boolean", "date", "timestamp")


def _type_from_bits(prefix: str) -> Column:
    """The first type that every cell reads as; text without any cell."""
    out = F.when(F.col(f"{prefix}bits").isNull(), F.lit("string"))
    for at, name in enumerate(FLAG_NAMES):
        found = F.format_string("decimal(%d,0)", F.col(f"{prefix}digits")) if name == "decimal" else F.lit(name)
        out = out.when(F.col(f"{prefix}bits").bitwiseAND(F.lit(1 << at)) != 0, found)
    return out.otherwise(F.lit("string"))


def column_facts(cells: DataFrame) -> DataFrame:
    """Per (file_id, col_index): the type over all usable lines (``all_type``)
    and over the lines after the first (``body_type``).

    Each cell's type tests run once, in a projection, and give one number; the
    aggregation then only combines fixed-width numbers (a hash aggregation,
    partial on the map side).
    """
    bits, later = F.col("bits"), ~F.col("is_first")
    digits = F.when(bits.bitwiseAND(F.lit(1 << FLAG_NAMES.index("decimal"))) != 0, C.digits(F.col("value")))
    tested = cells.select("file_id", "col_index", "is_first", "value", C.type_bits(F.col("value"), FLAG_NAMES).alias("bits"))
    grouped = (tested.select("file_id", "col_index", "is_first", "bits", digits.alias("digits")).groupBy("file_id", "col_index")
               .agg(F.bit_and("bits").alias("a_bits"), F.max("digits").alias("a_digits"),
                    F.bit_and(F.when(later, bits)).alias("b_bits"), F.max(F.when(later, F.col("digits"))).alias("b_digits")))
    return grouped.select("file_id", "col_index", _type_from_bits("a_").alias("all_type"), _type_from_bits("b_").alias("body_type"))


def header_votes(facts: DataFrame) -> DataFrame:
    """Per file: vote and has_header.

    Each column whose body type is not string votes +1 when the first line's
    cell does not read as that type, -1 when it does, 0 when it is null.
    """
    t = F.col("body_type")
    cell = F.col("head_value")
    vote = (F.when((t == "string") | cell.isNull(), F.lit(0))
            .when(C.type_reads(cell, t), F.lit(-1)).otherwise(F.lit(1)))
    return (facts.groupBy("file_id").agg(F.sum(vote).cast("int").alias("vote"))
            .withColumn("has_header", F.col("vote") > 0))


def header_names(heads: DataFrame) -> DataFrame:
    """Column names from a header line: an empty name becomes ``_c<i>``;
    names equal ignoring case get their index appended (x,x -> x0,x1)."""
    named = heads.select("file_id", F.posexplode("head_cells").alias("col_index", "raw"))
    lower = F.lower(F.col("raw"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("file_id", lower)) > 1
    name = (F.when(F.col("raw").isNull(), F.concat(F.lit("_c"), F.col("col_index").cast("string")))
            .when(dup, F.concat(F.col("raw"), F.col("col_index").cast("string")))
            .otherwise(F.col("raw")))
    return named.select("file_id", F.col("col_index").cast("int"), name.alias("col_name"))


def file_schemas(columns: DataFrame) -> DataFrame:
    """Per file: names and types arrays in column order."""
    return (columns.groupBy("file_id")
            .agg(F.sort_array(F.collect_list(F.struct("col_index", "col_name", "type"))).alias("s"))
            .select("file_id", F.transform("s", lambda x: x["col_name"]).alias("names"),
                    F.transform("s", lambda x: x["type"]).alias("types")))


class Uploads:
    """The parsed view of all uploaded files, built lazily from raw lines.

    ``mode`` decides where a header is read: ``"vote"`` (per file, by the
    header vote), ``"header"`` (every file has one) or ``"noheader"``.
    """

    def __init__(self, lines: DataFrame, mode: str = VOTE):
        if mode not in (VOTE, HEADER, NO_HEADER):
            raise ValueError(f"unknown header mode {mode!r}")
        self.mode = mode
        # first lines, types and votes are the same with or without copies of
        # lines, so they are worked out on the lines as they came
        self._delivered = line_states(lines)
        self.parsed = line_states(unique_lines(lines))

    # First lines, facts and votes are small (one row per file, or per file and
    # column), and every output refers to them several times: each is written
    # once, when it is first needed, and always from the current lines.
    @cached_property
    def heads(self) -> DataFrame:
        return cut_lineage(first_lines(self._delivered), "first-lines")

    @cached_property
    def facts(self) -> DataFrame:
        head_values = self.heads.select("file_id", F.posexplode("head_cells").alias("col_index", "head_value"))
        return cut_lineage(column_facts(self._cells_seen()).join(
            head_values.withColumn("col_index", F.col("col_index").cast("int")), ["file_id", "col_index"], "left"), "column-facts")

    @cached_property
    def votes(self) -> DataFrame:
        return cut_lineage(self._files_seen().join(header_votes(self.facts), "file_id", "left")
                           .select("file_id", F.coalesce(F.col("vote"), F.lit(0)).alias("vote"),
                                   F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header")),
                           "header-votes")

    def _cells_seen(self) -> DataFrame:
        """Every cell at least once, the first line's marked (see :func:`all_cells`)."""
        return all_cells(self._delivered, self.heads)

    def _files_seen(self) -> DataFrame:
        return self._delivered.select("file_id").distinct()

    @property
    def file_ids(self) -> DataFrame:
        return self.votes.select("file_id")

    def stage(self, folder: str) -> "Uploads":
        """Write the parsed lines to ``folder`` and continue from there.

        Jobs that run several actions over the same uploads call this first:
        the lines are freed of copies and split once, and later actions read
        the written table instead of recomputing it (which also cuts the
        lineage, so a lost executor never re-parses everything).
        """
        # later steps read the split cells only, not the line texts
        (self.parsed.select("file_id", "line_no", "state",
                            F.when(F.col("state") == "ok", C.split_cells(F.col("text"))).alias("cells"))
         .write.mode("errorifexists").parquet(f"{folder}/parsed"))
        staged = Uploads.__new__(Uploads)
        staged.mode = self.mode
        staged.parsed = staged._delivered = self.parsed.sparkSession.read.parquet(f"{folder}/parsed")
        return staged

    def header_flags(self) -> DataFrame:
        """file_id, has_header (decided by ``mode``), vote."""
        if self.mode == VOTE:
            return self.votes.select("file_id", "has_header", "vote")
        return self.votes.select("file_id", F.lit(self.mode == HEADER).alias("has_header"), "vote")

    def columns(self) -> DataFrame:
        """file_id, col_index, col_name, type (after the header decision)."""
        flags = self.header_flags().select("file_id", "has_header")
        names = header_names(self.heads)
        facts = self.facts.join(flags, "file_id").join(shuffled(names), ["file_id", "col_index"])
        col_name = F.when(F.col("has_header"), F.col("col_name")).otherwise(
            F.concat(F.lit("_c"), F.col("col_index").cast("string")))
        col_type = F.when(F.col("has_header"), F.col("body_type")).otherwise(F.col("all_type"))
        return facts.select("file_id", "col_index", col_name.alias("col_name"), col_type.alias("type"))

    @cached_property
    def layouts(self) -> DataFrame:
        """All that is needed to read a file's records: file_id, first_no, k,
        has_header, and names and types in column order."""
        return cut_lineage(self.heads.select("file_id", "first_no", "k")
                           .join(self.header_flags().select("file_id", "has_header"), "file_id")
                           .join(file_schemas(self.columns()), "file_id"), "file-layouts")

    def _record_lines(self, *facts: str) -> DataFrame:
        """The usable lines that are records, with ``k`` and further facts of their file."""
        ok = self.parsed.where(F.col("state") == "ok")
        return (with_file_facts(ok, self.layouts.select("file_id", "first_no", "has_header", "k", *facts))
                .where(~(F.col("has_header") & (F.col("line_no") == F.col("first_no")))))

    def _record_cells(self, *facts: str) -> DataFrame:
        """One row per record and column: file_id, line_no, col_index, value and
        further facts of the file.  Cells are cleaned after they are exploded."""
        lines = self._record_lines(*facts)
        stored = "cells" in lines.columns
        source = F.col("cells") if stored else C.raw_cells(F.col("text"))
        cells = lines.select("file_id", "line_no", *facts, F.posexplode(padded_cells(source, F.col("k"))).alias("col_index", "raw"))
        value = F.col("raw") if stored else C.clean_cell(F.col("raw"))
        return cells.select("file_id", "line_no", F.col("col_index").cast("int"), value.alias("value"), *facts)

    def cells(self) -> DataFrame:
        """One row per record and column: file_id, line_no, col_index, value."""
        return self._record_cells()

    def named_cells(self) -> DataFrame:
        """cells() with col_name: the scan output."""
        return self._record_cells("names").select(
            "file_id", "line_no", "col_index", F.get("names", F.col("col_index")).alias("col_name"), "value")

    def typed_cells(self) -> DataFrame:
        """cells() with the column's name and type and the typed value."""
        named = self._record_cells("names", "types").select(
            "file_id", "line_no", "col_index", F.get("names", F.col("col_index")).alias("col_name"),
            F.get("types", F.col("col_index")).alias("type"), "value")
        return named.withColumn("typed", C.typed_cell(F.col("value"), F.col("type")))

    def file_schema(self) -> DataFrame:
        """Per file: names and types arrays in column order."""
        return self.layouts.select("file_id", "names", "types")

    def records(self, *facts: str) -> DataFrame:
        """Records as rows: file_id, line_no, cells (array of text cells) and
        further facts of their file."""
        lines = self._record_lines(*facts)
        return lines.select("file_id", "line_no", padded_cells(_cells_of(lines), F.col("k")).alias("cells"), *facts)

    def shapes(self) -> DataFrame:
        """Per file: has_header, samples (records), attributes (k)."""
        flags = self.header_flags().select("file_id", "has_header")
        heads = self.heads.select("file_id", "first_no", "k")
        ok = self.parsed.where(F.col("state") == "ok").groupBy("file_id").agg(F.count(F.lit(1)).alias("ok_lines"))
        return (heads.join(flags, "file_id").join(ok, "file_id")
                .select("file_id", "has_header",
                        (F.col("ok_lines") - F.when(F.col("has_header"), 1).otherwise(0)).cast("long").alias("samples"),
                        F.col("k").cast("int").alias("attributes")))


# ----- typed working tables of uploaded files ------------------------------------------
TYPED_FIELDS = {"int": "i64", "bigint": "i64", "double": "f64", "boolean": "bool",
                "date": "date", "timestamp": "ts", "string": "str"}


def spark_type(type_name: str) -> str:
    """Spark SQL type for an inferred type name."""
    if type_name == "timestamp":
        return "timestamp_ntz"
    return type_name


def typed_field(type_name: str) -> str:
    return "dec" if type_name.startswith("decimal") else TYPED_FIELDS[type_name]


def typed_records(uploads: "Uploads", *facts: str) -> DataFrame:
    """Typed records as rows: file_id, line_no, cells (array of typed structs in
    column order) and further facts of their file.  No regrouping of cells."""
    rec = uploads.records(*dict.fromkeys([*facts, "types"]))
    return rec.select("file_id", "line_no", F.transform(
        "cells", lambda x, i: C.typed_cell(x, F.get(F.col("types"), i))).alias("cells"), *facts)


def typed_table_of_file(spark: SparkSession, rows_path: str, schemas: DataFrame, file_id: int) -> DataFrame:
    """The wide typed working table of one uploaded file.

    Reads only that file's partition of the shared typed store and projects
    each cell to its column with the stored name and type.
    """
    schema = schemas.where(F.col("file_id") == file_id).orderBy("col_index").collect()
    rows = spark.read.parquet(rows_path).where(F.col("file_id") == file_id)
    cols = [F.col("cells")[r["col_index"]][typed_field(r["type"])].cast(spark_type(r["type"])).alias(r["col_name"])
            for r in schema]
    return rows.select(*cols, *[c for c in rows.columns if c == OUTLIER_FLAG])
