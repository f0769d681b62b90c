"""Structured Streaming jobs: ingesting uploaded lines and keeping running
counts and profiles while data arrives.

Every job reads its table folder as a file stream with an explicit schema,
keeps progress in a checkpoint folder (a restart resumes where it stopped,
counting nothing twice) and writes to a table on shared storage:

* raw line ingest: every arrival is appended once through the exactly-once
  file sink; copies of a line are reduced to the earliest when it is read;
* running counts: streaming aggregations in complete mode whose every
  snapshot replaces the result table (``foreachBatch``, idempotent per
  batch id);
* running profiles: each micro-batch adds its new lines to stored counts of
  cell texts and works out the profile of the files it touched from these.

No watermark is set: late lines always count, however late.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.cell_profile import UPLOAD_PROFILE_COLUMNS
from tableprep.operators.counted_profile import COUNTS, CountedUploads, add_up, count_cells, counted_profile
from tableprep.session import path_exists, run_folder, scratch_folder, stream_source
from tableprep.sources.tables import CSV_LINES_SCHEMA, table_path
from tableprep.sources.uploads import unique_lines

# Input files that one micro-batch takes in, unless told otherwise.
FILES_PER_BATCH = 1000
# Parts of the stored cell counts (by file id); a batch rewrites those it touches.
PARTS = 256
# What has been seen is kept on disk, however many lines that is.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_source(spark, path)))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshot_writer(target: str):
    """foreachBatch function that stores a complete-mode snapshot.

    Each batch is written to its own folder named by batch id (a replayed
    batch rewrites the same folder); readers take the snapshot of the
    largest batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write



def latest_snapshot(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The result table as of the last completed batch, or of the last one
    with a number below ``before``; None if there is none."""
    every = spark.read.option("basePath", target).parquet(target)
    if before is not None:
        every = every.where(F.col("batch") < before)
    last = every.agg(F.max("batch")).collect()[0][0]
    return None if last is None else spark.read.parquet(f"{target}/batch={last}")


# ----- raw line ingest -------------------------------------------------------------------
def ingest_lines(spark: SparkSession, source: str, raw: str, checkpoint: str) -> None:
    """Append every arrival once to the raw table at ``raw``.

    No state is kept, however many lines have been seen; :func:`raw_lines`
    reads each line once.
    """
    query = (_stream(spark, source, CSV_LINES_SCHEMA).writeStream.format("parquet").option("path", raw)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    _run(query)


def raw_lines(spark: SparkSession, raw: str) -> DataFrame:
    """Each (file_id, line_no) once, with the earliest arrival of its copies,
    whatever order they came in."""
    return unique_lines(spark.read.schema(CSV_LINES_SCHEMA).parquet(raw)).select(*CSV_LINES_SCHEMA.fieldNames())


def stream_ingest_csv_lines(spark, data_dir):
    folder = run_folder(spark, "ingest", lasting=True)
    ingest_lines(spark, table_path(data_dir, "csv_lines"), f"{folder}/raw_lines", f"{folder}/_checkpoint")
    return raw_lines(spark, f"{folder}/raw_lines")


# ----- running counts ----------------------------------------------------------------------
def line_counts(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Per file: distinct lines, blank lines, first and last arrival.

    Lines are counted without their copies, while arrival times are taken
    over all copies; each has a stream of its own.
    """
    blank = F.regexp_replace(F.col("line"), r"\r\z", "") == ""
    lines = _stream(spark, source, CSV_LINES_SCHEMA)
    running = {
        "counts": lines.dropDuplicates(["file_id", "line_no"]).groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank_lines")),
        "times": lines.groupBy("file_id")
        .agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")),
    }
    with state_on_disk(spark):
        for name, table in running.items():
            _run(table.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(f"{target}/{name}"))
                 .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())


def latest_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """The line counts as of the last completed batch."""
    return latest_snapshot(spark, f"{target}/counts").join(latest_snapshot(spark, f"{target}/times"), "file_id")


def stream_line_counts(spark, data_dir):
    folder = run_folder(spark, "line-counts", lasting=True)
    line_counts(spark, table_path(data_dir, "csv_lines"), f"{folder}/result", f"{folder}/_checkpoint")
    return latest_line_counts(spark, f"{folder}/result")


def null_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Running null counts per column of a table arriving as a stream."""
    schema = spark.read.parquet(source).schema
    rows = _stream(spark, source, schema)
    cols = schema.fieldNames()
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])

    def write(batch: DataFrame, batch_id: int) -> None:
        long = batch.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("nulls"), F.col("_rows").alias("rows"))
            for i, c in enumerate(cols)])))
        long.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def stream_null_counts(spark, data_dir):
    folder = run_folder(spark, "null-counts", lasting=True)
    null_counts_stream(spark, table_path(data_dir, "housing_blocks"), f"{folder}/result", f"{folder}/_checkpoint")
    return latest_snapshot(spark, f"{folder}/result").select("feature", "nulls", "rows")


def audit_action_counts(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Per action text: records and distinct file id texts.

    The state holds one count per (action, file id text); each snapshot is
    reduced to one row per action before it is stored (streaming
    aggregations cannot count distinct values directly).
    """
    schema = spark.read.parquet(source).schema
    log = _stream(spark, source, schema)
    pairs = log.groupBy("action", "csvfileid").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        per_action = batch.groupBy("action").agg(F.sum("n").cast("long").alias("n"),
                                                 F.count("csvfileid").alias("files"))
        per_action.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (pairs.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def stream_audit_action_counts(spark, data_dir):
    folder = run_folder(spark, "audit-counts", lasting=True)
    audit_action_counts(spark, table_path(data_dir, "audit_log"), f"{folder}/result", f"{folder}/_checkpoint")
    return latest_snapshot(spark, f"{folder}/result").select("action", "n", "files")


# ----- running profiles of uploads ----------------------------------------------------------------
def profile_uploads_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep every file's profile current while its lines arrive.

    No line is read twice: copies are known by the stream's state, and profiles
    follow from counts of cell texts (:mod:`tableprep.operators.counted_profile`),
    which are stored in parts by file.  A micro-batch reads its own lines and the
    parts of the files it touches, and writes those parts anew; ``parts`` tells
    which batch wrote each part last.  A batch repeated after a stop reads what it
    read before and writes the same folders again.

    Only the batch itself is read in the stream's own session, where Spark plans
    without adapting to what it finds; all else is planned in ``spark``.
    """
    def before(name: str, batch_id: int) -> DataFrame | None:
        target = f"{folder}/{name}"
        return latest_snapshot(spark, target, before=batch_id) if path_exists(spark, target) else None

    def write(batch: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("file_id"), F.lit(PARTS)).cast("int").alias("part")
        arrived = scratch_folder(spark, "fresh-counts")
        count_cells(batch).write.mode("errorifexists").parquet(arrived)
        fresh = spark.read.schema(COUNTS).parquet(arrived)
        parts = before("parts", batch_id)
        written = {} if parts is None else {r["part"]: r["written_by"] for r in parts.collect()}
        touched = [r["part"] for r in fresh.select(part).distinct().collect()]
        stored = [f"{folder}/counts/batch={written[p]}/part={p}" for p in touched if p in written]
        counts = add_up(fresh.unionByName(spark.read.schema(COUNTS).parquet(*stored))) if stored else fresh
        # rows of a part meet in few tasks, or every task would write a file for every part
        counts.select("*", part).hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(f"{folder}/counts/batch={batch_id}")
        files = fresh.select("file_id").distinct()
        current = spark.read.schema(f"{COUNTS}, part int").parquet(f"{folder}/counts/batch={batch_id}").drop("part")
        profiles = counted_profile(CountedUploads(current.join(files, "file_id", "left_semi")))
        previous = before("profiles", batch_id)
        if previous is not None:
            profiles = previous.join(files, "file_id", "left_anti").unionByName(profiles)
        profiles.write.mode("overwrite").parquet(f"{folder}/profiles/batch={batch_id}")
        spark.createDataFrame(sorted((written | dict.fromkeys(touched, batch_id)).items()), "part int, written_by bigint") \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/parts/batch={batch_id}")

    lines = _stream(spark, source, CSV_LINES_SCHEMA, files_per_batch).dropDuplicates(["file_id", "line_no"])
    with state_on_disk(spark):
        _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())


def stream_profile_upload(spark, data_dir):
    folder = run_folder(spark, "stream-profile", lasting=True)
    profile_uploads_stream(spark, table_path(data_dir, "csv_lines"), folder)
    return latest_snapshot(spark, f"{folder}/profiles").select(*UPLOAD_PROFILE_COLUMNS)
