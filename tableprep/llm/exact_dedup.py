"""Exact de-duplication as a stateful stream.

Documents arrive as files.  For every digest the stream's state keeps how many
documents had it, and the identifier and place (file and row) of the best one.
The state never expires and lives in RocksDB on disk, with its checkpoint in
shared storage, so later files are compared with everything seen before.
Copies are combined in each task before they reach the state; one text that
makes up a third of all documents is no burden.

A digest only proposes copies: documents that share one are grouped by their full
text, too, before any is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.session import cut_lineage, scratch_folder, stream_source

# State on disk; no space is set aside in advance for each of many partitions.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ["file", "row"]


def without_space(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _read(rows: DataFrame, key: str, text: str, digest_bits: int) -> DataFrame:
    """Identifier, text, digest, length and place of every document."""
    body = without_space(F.col(text))
    return rows.select(F.col(key).cast("bigint").alias("doc_id"), body.alias("body"),
                       F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
                       F.sha2(body, 256).alias("sha256"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row")) \
        .withColumn("digest", F.substring("sha256", 1, digest_bits // 4))


def _best() -> Column:
    """Most characters, then the smallest identifier, then the first place."""
    return F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id",
                          *PLACE))


def update_state(spark: SparkSession, source: str, state: str, key: str = "doc_id", text: str = "text",
                 digest_bits: int = 256, files_per_batch: int = 1000) -> None:
    """Take in the files of ``source`` that ``state`` has not seen yet.

    ``state`` is a folder in shared storage: ``progress`` holds the stream's
    checkpoint with its state, ``changes`` what each batch changed.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        schema = spark.read.parquet(source).schema
        rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .parquet(stream_source(spark, source)))
        groups = (_read(rows, key, text, digest_bits).groupBy("digest")
                  .agg(F.count("*").alias("size"), _best().alias("best")))
        query = (groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/progress")
                 .foreachBatch(lambda changed, batch: changed.write.mode("overwrite")
                               .parquet(f"{state}/changes/batch={batch}"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def find_copies(spark: SparkSession, source: str, state: str | None = None, key: str = "doc_id",
                text: str = "text", digest_bits: int = 256, files_per_batch: int = 1000) -> DataFrame:
    """One row for each document of the Parquet table ``source``: ``doc_id``,
    ``keep_id`` (the document that stays for its text), ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts are equal when they are the same without white space.  The one with
    the most characters stays, then the one with the smallest identifier (null
    last), then the first in the table, so exactly one row of a group is kept
    even when identifiers repeat.  Null and empty texts form one group.  An
    empty table gives an empty result.  A ``state`` folder given again only
    takes in new files.
    """
    state = state or scratch_folder(spark, "copies")
    update_state(spark, source, state, key, text, digest_bits, files_per_batch)
    rows = _read(spark.read.parquet(source), key, text, digest_bits)
    if not rows.take(1):
        return _result(rows.withColumns({"size": F.lit(0).cast("bigint"), "best": F.struct("doc_id", *PLACE)}))
    changes = spark.read.parquet(f"{state}/changes")
    # written, so that the join can split a text that very many documents share
    groups = cut_lineage(changes.groupBy("digest").agg(F.max_by(F.struct("size", "best"), "batch").alias("g"))
                         .select("digest", "g.size", "g.best"), "groups-of-copies")
    # the text is only needed where there is something to compare it with
    found = cut_lineage(rows.join(groups, "digest").withColumn("body", F.when(F.col("size") > 1, F.col("body"))),
                        "found-copies")
    # copies are combined in each task, so that a text travels once from each
    clashes = cut_lineage(found.where("size > 1").groupBy("digest", "body").agg(F.lit(1).alias("one"))
                          .groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes")
    if not clashes.take(1):
        return _result(found)
    # different texts with one digest: their groups are formed anew by the text itself
    apart = found.join(clashes, "digest", "left_semi").drop("size", "best")
    anew = cut_lineage(apart.groupBy("body").agg(F.count("*").alias("size"), _best().alias("best")), "groups-by-text")
    return _result(found.join(clashes, "digest", "left_anti")).unionByName(_result(apart.join(anew, "body")))


def _result(found: DataFrame) -> DataFrame:
    first = (F.col("file") == F.col("best.file")) & (F.col("row") == F.col("best.row"))
    return found.select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                        first.alias("kept"), F.col("sha256").alias("text_sha256"))
