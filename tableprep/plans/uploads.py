"""Jobs over all uploaded files at once, from their raw lines.

Every job reads ``csv_lines`` (and, where needed, the file, project and tag
records) from the folder of the service's tables and processes all files in
the same Spark jobs: nothing loops over files on the driver.  Jobs that
store tables, profiles or audit records do so in a fresh workspace folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions import cells as C
from tableprep.functions.columns import OUTLIER_FLAG, quoted
from tableprep.operators.cell_profile import (UPLOAD_PROFILE_COLUMNS, cell_profile, column_counts, logical_types,
                                               numeric_value, present)
from tableprep.operators.features import file_scales, file_vectors, hash_cells
from tableprep.operators.quantiles import grouped_exact_quantiles
from tableprep.plans.records import file_id_of
from tableprep.session import cut_lineage, run_folder, scratch_folder
from tableprep.sources.tables import read_table
from tableprep.sources.uploads import (HEADER, NO_HEADER, VOTE, Uploads, by_position, file_schemas, typed_records,
                                       unique_lines, with_file_facts)
from tableprep.workspace import STATEMENTS_AT_ONCE, Workspace

# Suffix of a working table's name, spelled as the service has always stored it.
WORKING_SUFFIX = "_prerocessing"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def _uploads(spark: SparkSession, data_dir: str, mode: str = VOTE) -> Uploads:
    return Uploads(_lines(spark, data_dir), mode)


def _staged(spark: SparkSession, data_dir: str) -> Uploads:
    """Uploads parsed once into a scratch folder (for jobs with several actions)."""
    return Uploads(_lines(spark, data_dir)).stage(scratch_folder(spark, "uploads"))


# ----- reading uploads ----------------------------------------------------------------
def csv_scan_header(spark, data_dir):
    """Every file read with its first line as header: one row per cell."""
    return _uploads(spark, data_dir, HEADER).named_cells()


def csv_scan_noheader(spark, data_dir):
    """Every file read without header (columns _c0, _c1, ...): one row per cell."""
    return _uploads(spark, data_dir, NO_HEADER).named_cells()


def csv_header_vote(spark, data_dir):
    """Per file: the header vote and whether the first line is a header."""
    return _uploads(spark, data_dir).votes.select("file_id", "vote", "has_header")


def csv_infer_types(spark, data_dir):
    """Per file and column: name after the header decision and inferred type."""
    return _uploads(spark, data_dir).columns().select("file_id", "col_index", "col_name", "type")


def _shapes_all(u: Uploads) -> DataFrame:
    """Shapes for every file with lines, also files without a usable line."""
    return (u.file_ids.join(u.shapes(), "file_id", "left")
            .select("file_id", F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
                    F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
                    F.coalesce(F.col("attributes"), F.lit(0)).cast("int").alias("attributes")))


def csv_file_shapes(spark, data_dir):
    """Per file: project, path, header decision, records and columns."""
    u = _uploads(spark, data_dir)
    files = read_table(spark, data_dir, "csv_files").select("file_id", "project_id", "file_path")
    return (_shapes_all(u).join(files, "file_id", "left")
            .select("file_id", "project_id", "file_path", "has_header", "samples", "attributes"))


def duplicate_lines_by_file(spark, data_dir):
    """Per file: records, distinct records (cell texts compared) and repeats."""
    u = _uploads(spark, data_dir)
    per_record = u.records().groupBy("file_id", "cells").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_record.groupBy("file_id").agg(F.sum("copies").alias("records"),
                                                F.count(F.lit(1)).alias("distinct_records"))
    return (u.file_ids.join(per_file, "file_id", "left")
            .select("file_id", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
                    F.coalesce(F.col("distinct_records"), F.lit(0)).cast("long").alias("distinct_records"))
            .withColumn("duplicates", F.col("records") - F.col("distinct_records")))


def working_names(files: DataFrame) -> DataFrame:
    """file_id, project_id, stem, base_name, working_name from file records.

    The stem is the last path segment (after '/' or '\\') cut before its
    first '.'; case, spaces and Unicode are kept.
    """
    segment = F.regexp_extract(F.col("file_path"), r"([^/\\]*)$", 1)
    stem = F.substring_index(segment, ".", 1)
    base = F.concat(stem, F.lit("_"), F.col("file_id").cast("string"), F.lit("_"),
                    F.col("project_id").cast("string"))
    return files.select("file_id", "project_id", stem.alias("stem"), base.alias("base_name"),
                        F.concat(base, F.lit(WORKING_SUFFIX)).alias("working_name"))


def working_table_names(spark, data_dir):
    files = read_table(spark, data_dir, "csv_files")
    return working_names(files).select("file_id", "stem", "base_name", "working_name")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines whose cell count differs from their file's, or with an unclosed quote.

    k is the cell count of the file's first non-empty line; later non-empty
    lines are checked in the order unclosed quote, short, long.
    """
    text = C.strip_cr(F.col("line"))
    lines_u = (unique_lines(lines)
               .select("file_id", "line_no", "line", text.alias("text"))
               .where(F.col("text") != "")
               .withColumn("unclosed", C.has_unclosed_quote(F.col("text")))
               .withColumn("n_all", F.size(C.split_cells(F.col("text")))))
    first = cut_lineage(lines_u.groupBy("file_id").agg(F.min_by(F.col("n_all"), F.col("line_no")).alias("expected"),
                                                       F.min("line_no").alias("first_no")), "first-lines")
    checked = with_file_facts(lines_u, first).where(F.col("line_no") > F.col("first_no"))
    reason = (F.when(F.col("unclosed"), F.lit("unclosed_quote"))
              .when(F.col("n_all") < F.col("expected"), F.lit("short"))
              .when(F.col("n_all") > F.col("expected"), F.lit("long")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "line",
                    F.when(F.col("unclosed"), F.lit(None)).otherwise(F.col("n_all")).cast("int").alias("n_cells"),
                    F.col("expected").cast("int"), "reason"))


def quarantine_malformed_lines(spark, data_dir):
    """Set malformed lines aside in their own table and return them; the good
    ones are kept for loading in another."""
    lines = _lines(spark, data_dir)
    folder = run_folder(spark, "quarantine")
    malformed_lines(lines).write.mode("errorifexists").parquet(f"{folder}/quarantined_lines")
    bad = spark.read.parquet(f"{folder}/quarantined_lines").select("file_id", "line_no")
    lines.join(bad, ["file_id", "line_no"], "left_anti").write.mode("errorifexists").parquet(f"{folder}/good_lines")
    return spark.read.parquet(f"{folder}/quarantined_lines")


def _json_literal(text: Column) -> Column:
    """A text as a JSON string literal (quotes and escapes by Spark's writer)."""
    j = F.to_json(F.array(text))
    return j.substr(F.lit(2), F.length(j) - 2)


def _json_value(typed: Column, type_name: Column) -> Column:
    f = typed["f64"]
    special = F.when(F.isnan(f), F.lit('"NaN"')).when(f == float("inf"), F.lit('"Infinity"')).when(
        f == float("-inf"), F.lit('"-Infinity"'))
    return (F.when(typed["i64"].isNotNull(), typed["i64"].cast("string"))
            .when(typed["dec"].isNotNull(), typed["dec"].cast("string"))
            .when(f.isNotNull(), F.coalesce(special, f.cast("string")))
            .when(typed["bool"].isNotNull(), typed["bool"].cast("string"))
            .when(typed["date"].isNotNull(), _json_literal(typed["date"].cast("string")))
            .when(typed["ts"].isNotNull(), _json_literal(F.regexp_replace(typed["ts"].cast("string"), " ", "T")))
            .when(typed["str"].isNotNull(), _json_literal(typed["str"])))


def upload_json(u: Uploads) -> DataFrame:
    """Every record of every file as a JSON object text with typed values."""
    rec = typed_records(u, "names", "types")
    values = F.transform(F.col("cells"), lambda x, i: _json_value(x, F.get(F.col("types"), i)))
    pairs = F.transform(values, lambda v, i: F.when(
        v.isNotNull(), F.concat(_json_literal(F.get(F.col("names"), i)), F.lit(":"), v)))
    body = F.array_join(F.filter(pairs, lambda p: p.isNotNull()), ",")
    return rec.select("file_id", "line_no", F.concat(F.lit("{"), body, F.lit("}")).alias("json"))


def upload_table_preview(spark, data_dir):
    return upload_json(_uploads(spark, data_dir))


def upload_profiles(u: Uploads) -> DataFrame:
    """Profile rows of every file and column (see :mod:`cell_profile`)."""
    return cell_profile(u.typed_cells(), _shapes_all(u))


def upload_counts(u: Uploads) -> DataFrame:
    """Type, distinct count and missing share of every file and column."""
    return column_counts(u.typed_cells(), _shapes_all(u))


def unique_count_headerless(spark, data_dir):
    u = _uploads(spark, data_dir)
    return (upload_counts(u).join(u.votes.select("file_id", "has_header"), "file_id")
            .select("file_id", "col_index", "feature", "unique", "has_header"))


# ----- tags ------------------------------------------------------------------------------
def latest_sessions(tags: DataFrame) -> DataFrame:
    """Tags of each file's latest session (largest tagged_at, then session_id)."""
    latest = (tags.groupBy("file_id")
              .agg(F.max(F.struct("tagged_at", "session_id")).alias("m"))
              .select("file_id", F.col("m.session_id").alias("session_id")))
    return tags.join(latest, ["file_id", "session_id"])


def latest_usage_tags(spark, data_dir):
    """Tags of each file's latest session, marking those naming no column."""
    tags = read_table(spark, data_dir, "usage_tags")
    cols = _uploads(spark, data_dir).columns().select("file_id", F.col("col_name").alias("feature"),
                                                      F.lit(True).alias("known")).distinct()
    return (latest_sessions(tags).join(cols, ["file_id", "feature"], "left")
            .select("file_id", "session_id", "tag_id", "feature", "usage",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def usage_by_column(tags: DataFrame, columns: DataFrame) -> DataFrame:
    """file_id, col_index, usage for the columns of tagged files.

    The latest session's tag whose feature equals the column name exactly
    wins (the last tag_id within the session); a null usage or no tag is ''.
    """
    latest = latest_sessions(tags)
    per_feature = (latest.groupBy("file_id", F.col("feature").alias("col_name"))
                   .agg(F.max_by("usage", "tag_id").alias("usage")))
    tagged_files = tags.select("file_id").distinct()
    return (columns.join(tagged_files, "file_id", "left_semi")
            .join(per_feature, ["file_id", "col_name"], "left")
            .select("file_id", "col_index", "col_name",
                    F.coalesce(F.col("usage"), F.lit("")).alias("usage")))


def annotate_usage(spark, data_dir):
    tags = read_table(spark, data_dir, "usage_tags")
    cols = _uploads(spark, data_dir).columns()
    return usage_by_column(tags, cols).select("file_id", "col_index", F.col("col_name").alias("feature"), "usage")


# ----- working tables of uploads -------------------------------------------------------
def register_uploads(ws: Workspace, u: Uploads, files: DataFrame) -> DataFrame:
    """Load every file with lines and a file record into its typed working
    table (version 0), unless that working table exists.

    The plan (which files are new) is written first, so the returned
    ``created`` flags describe the state before the load.  Returns file_id,
    working_name, rows, columns, created.
    """
    names = working_names(files).select("file_id", "working_name")
    targets = names.join(_shapes_all(u), "file_id")
    existing = ws.live_datasets().select(F.col("dataset").alias("working_name"),
                                         F.lit(True).alias("_old")).distinct()
    plan = (targets.join(existing, "working_name", "left")
            .select("file_id", "working_name", F.col("samples").alias("rows"),
                    F.col("attributes").cast("int").alias("columns"),
                    F.col("_old").isNull().alias("created")))
    plan = _materialise(ws, plan, "register")
    fresh = plan.where(F.col("created"))
    fresh_ids = fresh.select("file_id")
    records = typed_records(u).join(fresh_ids, "file_id", "left_semi")
    schemas = u.columns().join(fresh_ids, "file_id", "left_semi")
    entries = fresh.select("file_id", F.col("working_name").alias("dataset"), "columns")
    ws.write_upload_version(0, records, entries, schemas=schemas)
    ws.set_header_flags(u.votes.select("file_id", F.when(F.col("has_header"), "true")
                                       .otherwise("false").alias("has_headers")))
    return plan


def _fresh(spark: SparkSession, purpose: str) -> Workspace:
    return Workspace(spark, run_folder(spark, purpose, lasting=True))


def _materialise(ws: Workspace, df: DataFrame, name: str) -> DataFrame:
    """Write a job's result next to its tables and read it back, so later
    reads see the state right after the job (not a recomputation)."""
    path = f"{ws.root}/results/{name}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return ws.spark.read.parquet(path)


def register_working_table(spark, data_dir):
    ws = _fresh(spark, "register")
    u = _staged(spark, data_dir)
    files = read_table(spark, data_dir, "csv_files")
    return register_uploads(ws, u, files)


def profile_upload(spark, data_dir):
    """Header decision, typed working tables, and stored profiles of all files."""
    ws = _fresh(spark, "profile")
    u = _staged(spark, data_dir)
    files = read_table(spark, data_dir, "csv_files")
    register_uploads(ws, u, files)
    prof = _materialise(ws, upload_profiles(u).select(*UPLOAD_PROFILE_COLUMNS), "profiles")
    names = working_names(files).select("file_id", F.col("working_name").alias("dataset"))
    ws.save_profiles(prof.join(names, "file_id"))
    return prof


def freeze_profile(spark, data_dir):
    """Recompute each tagged file's profile and attach its latest usage tags;
    store it as the frozen profile beside the original one."""
    ws = _fresh(spark, "freeze")
    u = _staged(spark, data_dir)
    tags = read_table(spark, data_dir, "usage_tags")
    files = read_table(spark, data_dir, "csv_files")
    prof = _materialise(ws, upload_profiles(u).select(*UPLOAD_PROFILE_COLUMNS), "profiles")
    usage = usage_by_column(tags, u.columns()).select("file_id", "col_index", F.col("usage").alias("_usage"))
    frozen = (prof.join(usage, ["file_id", "col_index"])
              .withColumn("usage", F.col("_usage")).drop("_usage")
              .select(*UPLOAD_PROFILE_COLUMNS))
    frozen = _materialise(ws, frozen, "frozen")
    names = working_names(files).select("file_id", F.col("working_name").alias("dataset"))
    ws.save_profiles(prof.join(names, "file_id"), frozen=False)
    ws.save_profiles(frozen.join(names, "file_id"), frozen=True)
    return frozen


def list_datasets(spark, data_dir):
    """Working tables after loading every file and de-duplicating the
    housing table once: name, current version, rows."""
    from tableprep.plans import working_table as wt
    ws = _fresh(spark, "list")
    u = _staged(spark, data_dir)
    files = read_table(spark, data_dir, "csv_files")
    register_uploads(ws, u, files)
    ws.create(wt.TABLE, read_table(spark, data_dir, wt.TABLE))
    wt._dedupe_commit(ws)
    return ws.datasets()


def drop_repeated_records(ws: Workspace) -> None:
    """Version 1 of every upload that has none yet: each distinct record once."""
    todo = _pending(ws, 0, 1)
    loaded = ws.upload_records(0).join(todo.select("file_id"), "file_id", "left_semi")
    ws.write_upload_version(1, loaded.groupBy("file_id", "cells").agg(F.min("line_no").alias("line_no")), todo,
                            action="dropduplicate", detail="repeated records removed (all cells compared)")


def named_tables(ws: Workspace) -> DataFrame:
    """What SQL finds under the name of every upload's working table: one row for
    each column, with the table's rows and those that have a value there.

    Columns come from the named tables, counts from one job over all of them.
    """
    ws.name_uploads_in_sql()
    known = ws.named_in_sql
    tables = ws.live_datasets().where("file_id is not null").select("dataset", "file_id").distinct().toLocalIterator()

    def columns_of(table) -> list[tuple]:
        return [(table["dataset"], table["file_id"], at, field.name, field.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
                for at, field in enumerate(ws.spark.table(quoted(table["dataset"])).schema)]

    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        columns = [c for found in pool.map(columns_of, (t for t in tables if t["dataset"] in known)) for c in found]
    named = ws.spark.createDataFrame(columns, "working_name string, file_id bigint, col_index int, col_name string, type string")
    cells = ws.current_upload_records().select("file_id", F.posexplode("cells").alias("col_index", "typed"))
    counts = cells.groupBy("file_id", "col_index").agg(F.count("*").alias("rows"), F.count_if(present(F.col("typed"))).alias("filled"))
    return named.join(counts, ["file_id", "col_index"], "left").select(
        "working_name", "col_index", "col_name", "type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "filled")])


def working_tables_in_sql(spark, data_dir):
    """Load every upload, drop its repeated records and select from it by name."""
    ws = _fresh(spark, "named")
    register_uploads(ws, _staged(spark, data_dir), read_table(spark, data_dir, "csv_files"))
    drop_repeated_records(ws)
    return named_tables(ws)


# ----- from raw lines to clean versioned tables ---------------------------------------------
def _pending(ws: Workspace, done_version: int, next_version: int) -> DataFrame:
    """Live upload datasets at ``done_version`` without ``next_version`` yet."""
    live = ws.live_datasets()
    done = live.where(F.col("version") == next_version).select("dataset")
    return (live.where((F.col("version") == done_version) & F.col("file_id").isNotNull())
            .join(done, "dataset", "left_anti")
            .select("file_id", "dataset", "columns", F.col("rows").alias("rows_before")))


def _numbers(records: DataFrame, *others: str) -> DataFrame:
    """(file_id, line_no, col_index, x): numeric cells, non-null and non-NaN."""
    cells = records.select("file_id", "line_no", *others, F.posexplode("cells").alias("col_index", "typed"))
    return (cells.select("file_id", "line_no", *others, "col_index", numeric_value(F.col("typed")).alias("x"))
            .where(F.col("x").isNotNull() & ~F.isnan(F.col("x"))))


def outside_values(records: DataFrame, k: float = 1.5) -> DataFrame:
    """Every numeric value of many files that lies outside its column's exact
    interquartile fences: file_id, line_no, col_index, value, q1, q3, lower,
    upper.  Fences that are no number (between infinities) leave nothing outside.
    """
    column = F.concat_ws(":", F.col("file_id").cast("string"), F.col("col_index").cast("string"))
    qs = grouped_exact_quantiles(_numbers(records).select(column.alias("feature"), "x"), (0.25, 0.75))
    spread = F.lit(k) * (F.col("q3") - F.col("q1"))
    fences = (qs.groupBy("feature")
              .agg(F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
                   F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"))
              .select("feature", "q1", "q3", (F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper"))
              .where(~F.isnan("lower") & ~F.isnan("upper"))
              .select(F.split("feature", ":")[0].cast("long").alias("file_id"),
                      F.split("feature", ":")[1].cast("int").alias("col_index"), "q1", "q3", "lower", "upper"))
    fenced = with_file_facts(records, cut_lineage(by_position(fences, "fences"), "fences"))
    fence = F.get("fences", F.col("col_index"))
    return (_numbers(fenced, "fences").where((F.col("x") < fence["lower"]) | (F.col("x") > fence["upper"]))
            .select("file_id", "line_no", "col_index", F.col("x").alias("value"), *[fence[c].alias(c) for c in ("q1", "q3", "lower", "upper")]))


def drop_outlier_records(records: DataFrame, k: float = 1.5) -> DataFrame:
    """Records of many files without those holding a value outside its
    column's exact interquartile fences (computed per file and column)."""
    flagged = outside_values(records, k).select("file_id", "line_no").distinct()
    return records.join(flagged, ["file_id", "line_no"], "left_anti")


def report_outliers(ws: Workspace, u: Uploads, files: DataFrame) -> DataFrame:
    """The values outside their column's fences, for every uploaded file.

    Each file's working table gets a next version in which ``is_outlier``
    tells for every record whether it holds such a value; no record is
    dropped.  Tables that have that version already keep it.
    """
    register_uploads(ws, u, files)
    records, schemas = ws.upload_records(0), ws.upload_schemas()
    found = _materialise(ws, outside_values(records), "outside-values")
    flags = found.select("file_id", "line_no").distinct().withColumn(OUTLIER_FLAG, F.lit(True))
    todo = _pending(ws, 0, 1)
    flagged = (records.join(todo.select("file_id"), "file_id", "left_semi")
               .join(flags, ["file_id", "line_no"], "left")
               .withColumn(OUTLIER_FLAG, F.coalesce(OUTLIER_FLAG, F.lit(False))))
    ws.write_upload_version(1, flagged, todo)
    names = schemas.select("file_id", F.col("col_index").cast("int"), F.col("col_name").alias("feature"))
    return found.join(names, ["file_id", "col_index"]).select(
        "file_id", "line_no", "col_index", "feature", "value", "q1", "q3", "lower", "upper")


def outlier_report_upload(spark, data_dir):
    """Outlier page of every uploaded file; its row flag is stored."""
    return report_outliers(_fresh(spark, "outlier-report"), _staged(spark, data_dir),
                           read_table(spark, data_dir, "csv_files"))


def hash_and_scale_records(ws: Workspace, u: Uploads, files: DataFrame) -> DataFrame:
    """Feature vectors of every record of every file: file_id, line_no,
    features and scaled, which is scaled by the file's own spread.

    The spreads are kept in the workspace, to scale records that come later.
    """
    typed = u.typed_cells().join(files.select("file_id"), "file_id", "left_semi")
    hashed = F.col("col_name") != OUTLIER_FLAG
    text = F.coalesce("typed.str", F.col("typed.bool").cast("string"))
    entries = cut_lineage(hash_cells(typed.select(
        "file_id", "line_no", "col_name", F.when(hashed, numeric_value(F.col("typed"))).alias("number"),
        F.when(hashed, text).alias("text"))), "vector-entries")
    scales = _materialise(ws, file_scales(entries, u.shapes()), "slot-scales")
    return file_vectors(entries, scales)


def hash_and_scale_upload(spark, data_dir):
    """Feature page of every uploaded file."""
    return hash_and_scale_records(_fresh(spark, "hash-and-scale"), _staged(spark, data_dir),
                                  read_table(spark, data_dir, "csv_files"))


def _typed_cells_of(records: DataFrame, schemas: DataFrame) -> DataFrame:
    named = with_file_facts(records, cut_lineage(file_schemas(schemas), "file-schemas"))
    cells = named.select("file_id", "line_no", "names", "types", F.posexplode("cells").alias("col_index", "typed"))
    return cells.select("file_id", "line_no", "col_index", "typed", F.get("names", F.col("col_index")).alias("col_name"),
                        F.get("types", F.col("col_index")).alias("type"))


def prepare_uploads(ws: Workspace, u: Uploads, files: DataFrame) -> DataFrame:
    """Raw lines to clean, versioned working tables for every file.

    Version 0: typed records; version 1: without repeated records
    (audit 'dropduplicate'); version 2: without records holding a value
    outside exact interquartile fences of its column (audit
    'dropOutliers'); then the profile of version 2 is stored.  Each step
    only takes files that have not finished it, and audit rows are never
    added twice, so a rerun after a stop resumes without repeating work.
    Returns file_id, rows_loaded, rows_deduplicated, rows_clean, attributes.
    """
    register_uploads(ws, u, files)
    drop_repeated_records(ws)
    todo2 = _pending(ws, 1, 2)
    schemas = ws.upload_schemas()
    v1r = ws.upload_records(1).join(todo2.select("file_id"), "file_id", "left_semi")
    ws.write_upload_version(2, drop_outlier_records(v1r), todo2, action="dropOutliers",
                            detail="records outside exact interquartile fences removed")
    live = ws.live_datasets()
    profiled = ws.profiles().select("dataset").distinct()
    todo3 = (live.where((F.col("version") == 2) & F.col("file_id").isNotNull())
             .join(profiled, "dataset", "left_anti").select("file_id", "dataset", "rows", "columns"))
    v2 = ws.upload_records(2).join(todo3.select("file_id"), "file_id", "left_semi")
    flags = u.votes.select("file_id", "has_header")
    shapes = (todo3.join(flags, "file_id", "left")
              .select("file_id", F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
                      F.col("rows").alias("samples"), F.col("columns").alias("attributes")))
    prof = cell_profile(_typed_cells_of(v2, schemas), shapes)
    ws.save_profiles(prof.join(todo3.select("file_id", "dataset"), "file_id"))
    rows = (ws.live_datasets().where(F.col("file_id").isNotNull())
            .groupBy("file_id")
            .agg(F.max(F.when(F.col("version") == 0, F.col("rows"))).alias("rows_loaded"),
                 F.max(F.when(F.col("version") == 1, F.col("rows"))).alias("rows_deduplicated"),
                 F.max(F.when(F.col("version") == 2, F.col("rows"))).alias("rows_clean"),
                 F.max("columns").cast("int").alias("attributes")))
    return rows


def prepare_upload_end_to_end(spark, data_dir):
    ws = _fresh(spark, "prepare")
    u = _staged(spark, data_dir)
    files = read_table(spark, data_dir, "csv_files")
    return _materialise(ws, prepare_uploads(ws, u, files), "prepared")


def freeze_cleaned(ws: Workspace, u: Uploads, files: DataFrame, tags: DataFrame) -> DataFrame:
    """The profile of each tagged file as its cleaned working table stands,
    with the latest usage tags, stored as the frozen one.

    Cleaning can lower a column's distinct values; its logical type stays that
    of the file as it was loaded.
    """
    prepare_uploads(ws, u, files)
    tagged = tags.select("file_id").distinct()
    live = ws.live_datasets().where(F.col("file_id").isNotNull()).join(tagged, "file_id", "left_semi")
    current = live.where(F.col("version") == 2).select("file_id", "dataset", "rows", "columns")
    schemas = ws.upload_schemas()
    shapes = (current.join(u.votes.select("file_id", "has_header"), "file_id")
              .select("file_id", "has_header", F.col("rows").alias("samples"), F.col("columns").alias("attributes")))
    clean = _typed_cells_of(ws.upload_records(2).join(tagged, "file_id", "left_semi"), schemas)
    loaded = _typed_cells_of(ws.upload_records(0).join(tagged, "file_id", "left_semi"), schemas)
    prof = (cell_profile(clean, shapes).drop("type", "usage")
            .join(logical_types(loaded), ["file_id", "col_index"])
            .join(usage_by_column(tags, u.columns()).select("file_id", "col_index", "usage"), ["file_id", "col_index"]))
    frozen = _materialise(ws, prof.select(*UPLOAD_PROFILE_COLUMNS), "frozen")
    ws.save_profiles(frozen.join(current.select("file_id", "dataset"), "file_id"), frozen=True)
    return frozen


def freeze_cleaned_upload(spark, data_dir):
    """Frozen profiles of all tagged uploads after cleaning."""
    return freeze_cleaned(_fresh(spark, "freeze-cleaned"), _staged(spark, data_dir),
                          read_table(spark, data_dir, "csv_files"), read_table(spark, data_dir, "usage_tags"))


def replay_actions(ws: Workspace, u: Uploads, files: DataFrame, log: DataFrame) -> DataFrame:
    """Rebuild cleaned working tables by repeating the logged actions.

    ``log(monitor_id, file_id, action)`` holds each file's actions in the order
    of ``monitor_id``; action n leads to version n of the file's table.  The
    same step of all files runs as one job, over the files that get that far.
    Unknown actions change nothing.  Returns monitor_id, file_id, step, action,
    rows_before and rows_after; the audit trail gets no new records.
    """
    register_uploads(ws, u, files)
    loaded = ws.live_datasets().where("version = 0 and file_id is not null").select("file_id")
    order = Window.partitionBy("file_id").orderBy("monitor_id", "action")
    steps = _materialise(ws, log.join(loaded, "file_id", "left_semi").select(
        "monitor_id", "file_id", F.row_number().over(order).alias("step"), "action"), "steps")
    for step in range(1, (steps.agg(F.max("step")).first()[0] or 0) + 1):
        actions = steps.where(F.col("step") == step).select("file_id", F.coalesce("action", F.lit("")).alias("action"))
        todo = _materialise(ws, _pending(ws, step - 1, step).join(actions, "file_id"), f"step-{step}")
        before = ws.upload_records(step - 1)
        repeated, fenced, other = (
            before.join(todo.where(which).select("file_id"), "file_id", "left_semi")
            for which in ("action = 'dropduplicate'", "action = 'dropOutliers'",
                          "action not in ('dropduplicate', 'dropOutliers')"))
        after = (repeated.groupBy("file_id", "cells").agg(F.min("line_no").alias("line_no"))
                 .unionByName(drop_outlier_records(fenced)).unionByName(other))
        ws.write_upload_version(step, after, todo)
    rows = ws.live_datasets().where("file_id is not null").select("file_id", F.col("version").alias("step"), "rows")
    before = rows.select("file_id", (F.col("step") + 1).alias("step"), F.col("rows").alias("rows_before"))
    return (steps.join(before, ["file_id", "step"]).join(rows.withColumnRenamed("rows", "rows_after"), ["file_id", "step"])
            .select("monitor_id", "file_id", "step", "action", "rows_before", "rows_after"))


def replay_audit_log(spark, data_dir):
    """Every upload's cleaning repeated from its raw lines, as the audit log tells."""
    log = read_table(spark, data_dir, "audit_log").withColumn("file_id", file_id_of(F.col("csvfileid")))
    return replay_actions(_fresh(spark, "replay"), _staged(spark, data_dir), read_table(spark, data_dir, "csv_files"), log)
