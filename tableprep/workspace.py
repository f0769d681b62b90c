"""Versioned working tables with an audit trail and a profile store.

A workspace is a folder on shared storage holding:

* ``data/<key>/v<N>-<id>``: the Parquet files of version N of a dataset
  (``key`` is derived from the dataset name, which may hold spaces, dots or
  any Unicode and is kept verbatim in the catalog);
* ``_versions``: an append-only catalog, one row per committed version
  (and one tombstone row per drop); the current version of a dataset is its
  largest live version;
* ``_audit``: an append-only table, one row per destructive action;
* ``_profiles``: an append-only profile store.

A commit writes the new version's files first and appends the catalog row
only after that write succeeded, so a failed write leaves the current
version and the audit trail untouched and earlier versions stay readable.
Rewriting a table from itself (``insert overwrite T select ... from T``) is
never needed.

Uploaded files are loaded in bulk into shared tables of typed records
(``uploads/v<N>-<id>``, partitioned and sorted by file and line);
their catalog rows point into them with the file id, and :meth:`Workspace.load` rebuilds the file's wide typed
table from the stored column schema.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions.columns import OUTLIER_FLAG, q, quoted
from tableprep.operators.changes import table_changes
from tableprep.session import cut_lineage

# Lines of an upload that are written by one task and lie together.
RECORDS_TOGETHER = 100_000
# Statements on names that run at once; they take the driver's time, not the cluster's.
STATEMENTS_AT_ONCE = 8

VERSIONS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("layout", T.StringType()),       # 'table' | 'cells' | 'dropped'
    T.StructField("path", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.IntegerType()),
    T.StructField("committed_at", T.TimestampType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("version_in", T.IntegerType()),
    T.StructField("version_out", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])

PROFILE_STORE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("frozen", T.BooleanType()),
    T.StructField("samples", T.LongType()),
    T.StructField("attributes", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("unique", T.LongType()),
    T.StructField("missing", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.StringType()),
    T.StructField("max", T.StringType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("usage", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])


def dataset_key(name: str) -> str:
    """Folder name for a dataset: readable prefix plus a hash of the full name."""
    readable = "".join(ch if ch.isascii() and (ch.isalnum() or ch in "_-") else "_" for ch in name)[:40]
    digest = hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]
    return f"{readable}-{digest}"


def _sql_columns(columns: list) -> str:
    """The select list that gives an upload's stored cells their names and types."""
    from tableprep.sources.uploads import spark_type, typed_field
    used, fields = set(), []
    for column in columns:
        name, at = column["col_name"], column["col_index"]
        while name.lower() in used:
            name = f"{name}_{at}"
        used.add(name.lower())
        fields.append(f"cast(cells[{at}].{typed_field(column['type'])} as {spark_type(column['type'])}) as {quoted(name)}")
    return ", ".join(fields)


class Workspace:
    """Datasets with numbered versions, an audit trail and stored profiles."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        # names that SQL knows, by their lower-case form
        self._named: dict[str, str] = {}
        # the view of current upload records that named uploads read
        self._shared_view = f"upload_records_{uuid.uuid4().hex[:8]}"

    # ----- storage helpers -------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def _delete_own(self, path: str) -> bool:
        """Delete a folder only if this workspace object wrote it."""
        if path not in self._written:
            return False
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(p, True)
        self._written.discard(path)
        return True

    def _read_meta(self, name: str, schema: T.StructType) -> DataFrame:
        path = self._path(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _append_meta(self, name: str, rows: list[tuple] | DataFrame, schema: T.StructType) -> None:
        if isinstance(rows, DataFrame):
            rows.write.mode("append").parquet(self._path(name))
        else:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self._path(name))

    @staticmethod
    def _now() -> _dt.datetime:
        # an instant (aware, UTC), comparable with Spark's current_timestamp()
        # whatever the time zones of the driver and the session
        return _dt.datetime.now(_dt.timezone.utc)

    # ----- catalog -----------------------------------------------------------
    def catalog(self) -> DataFrame:
        """All catalog rows (versions and drops)."""
        return self._read_meta("_versions", VERSIONS_SCHEMA)

    def _live(self) -> DataFrame:
        cat = self.catalog()
        last_drop = (cat.where(F.col("layout") == "dropped").groupBy("dataset")
                     .agg(F.max("committed_at").alias("dropped_at")))
        return (cat.where(F.col("layout") != "dropped").join(last_drop, "dataset", "left")
                .where(F.col("dropped_at").isNull() | (F.col("committed_at") > F.col("dropped_at")))
                .drop("dropped_at"))

    def versions(self, dataset: str) -> list[int]:
        rows = self._live().where(F.col("dataset") == dataset).select("version").collect()
        return sorted(r["version"] for r in rows)

    def current_version(self, dataset: str) -> int | None:
        vs = self.versions(dataset)
        return vs[-1] if vs else None

    def datasets(self) -> DataFrame:
        """One row per live dataset: dataset, current_version, rows."""
        live = self._live()
        latest = live.groupBy("dataset").agg(F.max("version").alias("current_version"))
        return (live.join(latest, "dataset")
                .where(F.col("version") == F.col("current_version"))
                .select("dataset", F.col("current_version").cast("int"), "rows"))

    def _entry(self, dataset: str, version: int | None):
        live = self._live().where(F.col("dataset") == dataset)
        if version is not None:
            live = live.where(F.col("version") == version)
        rows = live.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            raise KeyError(f"dataset {dataset!r} has no version {version if version is not None else ''}".strip())
        return rows[0]

    # ----- reading and writing versions -----------------------------------------
    def load(self, dataset: str, version: int | None = None) -> DataFrame:
        """The current version of a dataset, or the one named."""
        e = self._entry(dataset, version)
        if e["layout"] == "table":
            return self.spark.read.parquet(e["path"])
        from tableprep.sources.uploads import typed_table_of_file
        return typed_table_of_file(self.spark, e["path"], self.upload_schemas(), e["file_id"])

    def name_in_sql(self, dataset: str) -> None:
        """Let this session's SQL read the dataset's current version under its
        name, written in backticks when it holds spaces or dots.  The name
        follows later commits and ends with a drop through this object.  SQL
        ignores the case of names, so of two that differ in case only one can
        be used."""
        self._refuse_case_twin(dataset)
        self.load(dataset).createOrReplaceTempView(quoted(dataset))
        self._named[dataset.lower()] = dataset

    @property
    def named_in_sql(self) -> frozenset:
        return frozenset(self._named.values())

    def _is_named(self, dataset: str) -> bool:
        return self._named.get(dataset.lower()) == dataset

    def name_uploads_in_sql(self, namespace: str = "tableprep") -> list[str]:
        """Let this session's SQL read every uploaded file's working table under
        its name, written in backticks when it holds more than letters, digits and
        underscores.  A name always reads the current version and ends with a drop
        through this object.  Returns the names.

        Names are those of temporary views, the only ones that may hold blanks and
        any letters.  ``namespace`` is a schema, created if absent; its view
        ``working_tables`` lists every dataset with its version and rows, in later
        sessions too if the session's catalog lasts.  Two columns whose names SQL
        takes for one get their position appended.  One statement runs for each
        table and moves no data.
        """
        self._share_uploads()
        self.spark.sql(f"create schema if not exists {quoted(namespace)}")
        self.spark.sql(f"create or replace view {quoted(namespace)}.working_tables as {self._listing()}")
        uploads = self._current_uploads().select("dataset", "file_id")
        tables = (self.upload_schemas().join(uploads, "file_id").groupBy("dataset", "file_id")
                  .agg(F.sort_array(F.collect_list(F.struct("col_index", "col_name", "type"))).alias("columns")))

        def name(table) -> None:
            self.spark.sql(f"create or replace temporary view {quoted(table['dataset'])} as select {_sql_columns(table['columns'])} "
                           f"from {self._shared_view} where file_id = {table['file_id']}")

        with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
            for some in batched(tables.toLocalIterator(), 1000):
                for table in some:
                    self._refuse_case_twin(table["dataset"])
                    self._named[table["dataset"].lower()] = table["dataset"]
                list(pool.map(name, some))
        return sorted(self._named.values())

    def _share_uploads(self) -> None:
        # every named table goes through this view, so its plan is kept short
        self._records_of(cut_lineage(self._current_uploads(), "current-uploads")).createOrReplaceTempView(self._shared_view)

    def _listing(self) -> str:
        """SQL for the live datasets, read from the catalog's files each time."""
        catalog = f"parquet.`{self._path('_versions')}`"
        return (f"select v.dataset, max(v.version) as version, max_by(v.rows, v.version) as rows from {catalog} v "
                f"left join (select dataset, max(committed_at) as dropped_at from {catalog} where layout = 'dropped' "
                "group by dataset) d on v.dataset = d.dataset where v.layout <> 'dropped' "
                "and (d.dropped_at is null or v.committed_at > d.dropped_at) group by v.dataset")

    def _refuse_case_twin(self, dataset: str) -> None:
        if self._named.get(dataset.lower(), dataset) != dataset:
            raise ValueError(f"a table whose name differs from {dataset!r} only in case is already named")

    def _write_version(self, dataset: str, df: DataFrame, version: int) -> str:
        path = self._path(f"data/{dataset_key(dataset)}/v{version}-{uuid.uuid4().hex[:8]}")
        self._written.add(path)
        df.write.mode("errorifexists").parquet(path)
        return path

    def _count(self, path: str) -> int:
        return self.spark.read.parquet(path).count()

    def create(self, dataset: str, df: DataFrame, if_exists: str = "keep") -> bool:
        """Write ``df`` as version 0 unless the dataset exists.

        ``if_exists="keep"`` leaves an existing dataset unchanged and returns
        False; ``"error"`` raises.
        """
        if self.current_version(dataset) is not None:
            if if_exists == "keep":
                return False
            raise ValueError(f"dataset {dataset!r} exists")
        path = self._write_version(dataset, df, 0)
        self._append_meta("_versions", [(dataset, 0, "table", path, None, self._count(path),
                                          len(df.columns), self._now())], VERSIONS_SCHEMA)
        return True

    def commit(self, dataset: str, df: DataFrame, action: str | None = None,
               detail: str = "") -> int:
        """Write ``df`` as the next version and make it current.

        Columns are matched by name to the current version's columns (extra
        columns of ``df`` are appended after them).  With ``action`` one audit
        record with row counts before and after is appended.  Returns the
        new version number.
        """
        current = self.current_version(dataset)
        if current is None:
            self.create(dataset, df, if_exists="error")
            return 0
        before = self._entry(dataset, current)
        prev_cols = self.load(dataset, current).columns
        ordered = [c for c in prev_cols if c in df.columns] + [c for c in df.columns if c not in prev_cols]
        aligned = df.select(*[q(c) for c in ordered])
        version = current + 1
        path = self._write_version(dataset, aligned, version)
        rows_after = self._count(path)
        # the audit record comes first: a stop in between leaves no change without one
        if action and not (self._recorded().where((F.col("dataset") == dataset) & (F.col("version_out") == version)
                                                  & (F.col("action") == action)).take(1)):
            self.audit(dataset, current, version, action, detail, before["rows"], rows_after)
        self._append_meta("_versions", [(dataset, version, "table", path, None, rows_after,
                                          len(ordered), self._now())], VERSIONS_SCHEMA)
        if self._is_named(dataset):
            self.name_in_sql(dataset)
        return version

    def compare(self, dataset: str, old: int, new: int, key: str) -> DataFrame:
        """Rows added, removed and changed between two versions, matched by
        ``key`` (see :func:`tableprep.operators.changes.table_changes`)."""
        return table_changes(self.load(dataset, old), self.load(dataset, new), key)

    def drop(self, dataset: str) -> tuple[int, bool]:
        """Remove a dataset with all its versions; the audit trail stays.

        Returns (versions dropped, existed).  Folders written by this
        workspace object are deleted; older ones become unreachable through
        the catalog.
        """
        live = self._live().where(F.col("dataset") == dataset).select("path", "layout").collect()
        if not live:
            return 0, False
        self._append_meta("_versions", [(dataset, -1, "dropped", None, None, None, None, self._now())],
                          VERSIONS_SCHEMA)
        if self._is_named(dataset):
            self.spark.catalog.dropTempView(dataset)
            del self._named[dataset.lower()]
        for r in live:
            if r["layout"] == "table":
                self._delete_own(r["path"])
        return len(live), True

    # ----- uploaded files in bulk ---------------------------------------------------
    def live_datasets(self) -> DataFrame:
        """dataset, version of every live catalog row (for anti-joins)."""
        return self._live().select("dataset", "version", "file_id", "rows", "columns")

    def write_upload_version(self, version: int, records: DataFrame, entries: DataFrame,
                             schemas: DataFrame | None = None, action: str | None = None,
                             detail: str = "") -> DataFrame:
        """Write version ``version`` of many uploaded files in one job.

        ``records``: file_id, line_no, cells (typed structs) and, if they are
        flagged, ``is_outlier``, which the loaded table then has too.  ``entries``:
        file_id, dataset, columns and, with ``action``, rows_before (one row
        per file).  Records are partitioned by file and hundred thousand lines, so
        a file holding a large share of all records is spread over many tasks
        while the rest of each stays contiguous (Parquet statistics prune other
        files on load).  Ranges would need a sample of the records, for which all
        of them are worked out once more.  Row counts are taken from the written files.  Column
        schemas and audit rows (skipping any already recorded for the same
        dataset, version and action, so a rerun adds none) are appended
        before the catalog rows, which are the commit point.  Returns the
        committed entries with their row counts.
        """
        batch = f"v{version}-{uuid.uuid4().hex[:8]}"
        path = self._path(f"uploads/{batch}")
        self._written.add(path)
        flag = [c for c in records.columns if c == OUTLIER_FLAG]
        (records.select("file_id", "line_no", "cells", *flag, F.lit(batch).alias("batch"))
         .repartition("file_id", F.floor(F.col("line_no") / RECORDS_TOGETHER)).sortWithinPartitions("file_id", "line_no")
         .write.mode("errorifexists").parquet(path))
        counts = self.spark.read.parquet(path).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        ent_path = self._path(f"results/entries-v{version}-{uuid.uuid4().hex[:8]}")
        (entries.join(counts, "file_id", "left")
         .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
         .write.mode("errorifexists").parquet(ent_path))
        ent = self.spark.read.parquet(ent_path)
        if schemas is not None:
            schemas.withColumn("batch", F.lit(batch)).write.mode("append").parquet(self._path("_upload_schemas"))
        if action is not None:
            known = self._recorded().select("dataset", "version_out", "action")
            audit = ent.select(F.current_timestamp().alias("ts"), "dataset",
                               F.lit(version - 1).cast("int").alias("version_in"),
                               F.lit(version).cast("int").alias("version_out"),
                               F.lit(action).alias("action"), F.lit(detail).alias("detail"),
                               F.col("rows_before").cast("long"), F.col("rows").alias("rows_after"))
            fresh = audit.join(known, ["dataset", "version_out", "action"], "left_anti")
            self._append_meta("_audit", fresh.select(*AUDIT_SCHEMA.fieldNames()), AUDIT_SCHEMA)
        cat = ent.select(
            F.col("dataset"), F.lit(version).cast("int").alias("version"), F.lit("cells").alias("layout"),
            F.lit(path).alias("path"), F.col("file_id").cast("long"), F.col("rows").cast("long"),
            F.col("columns").cast("int"), F.current_timestamp().alias("committed_at"))
        self._append_meta("_versions", cat, VERSIONS_SCHEMA)
        if self._named:
            self._share_uploads()
        return ent

    def upload_schemas(self) -> DataFrame:
        """Column schemas of the live uploaded files: those stored with each
        file's version 0, not those of loads that stopped or were dropped."""
        loads = self._live().where((F.col("layout") == "cells") & (F.col("version") == 0)).select(
            "file_id", F.substring_index(F.col("path"), "/", -1).alias("batch"))
        return (self.spark.read.parquet(self._path("_upload_schemas"))
                .join(loads, ["file_id", "batch"], "left_semi").drop("batch"))

    def _recorded(self) -> DataFrame:
        """Audit records of the datasets as they now live: after a drop, a
        reloaded dataset's steps are recorded anew."""
        drops = (self.catalog().where(F.col("layout") == "dropped").groupBy("dataset")
                 .agg(F.max("committed_at").alias("dropped_at")))
        return (self.history().join(drops, "dataset", "left")
                .where(F.col("dropped_at").isNull() | (F.col("ts") > F.col("dropped_at"))).drop("dropped_at"))

    def upload_records(self, version: int) -> DataFrame:
        """Typed records of every uploaded file at ``version`` (live entries)."""
        return self._records_of(self._live().where((F.col("layout") == "cells") & (F.col("version") == version)))

    def _current_uploads(self) -> DataFrame:
        """The catalog row of each live upload's current version."""
        newest = F.max_by(F.struct("layout", "path", "file_id"), "version").alias("newest")
        return self._live().groupBy("dataset").agg(newest).select("dataset", "newest.*").where(F.col("layout") == "cells")

    def current_upload_records(self) -> DataFrame:
        """Typed records of every uploaded file as its working table now stands."""
        return self._records_of(self._current_uploads())

    def _records_of(self, live: DataFrame) -> DataFrame:
        paths = [r["path"] for r in live.select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], "file_id bigint, line_no bigint, cells array<int>")
        recs = self.spark.read.parquet(*paths)
        # each file's records come from the batch its live entry points to
        keys = live.select("file_id", F.substring_index(F.col("path"), "/", -1).alias("batch"))
        return recs.join(keys, ["file_id", "batch"], "left_semi").select("file_id", "line_no", "cells")

    def save_profiles(self, profiles: DataFrame, frozen: bool = False) -> DataFrame:
        """Append profiles of many datasets at once (``dataset`` column).

        Each dataset's entry gets version = its last stored version + 1.
        """
        last = self.profiles().groupBy("dataset").agg(F.max("version").alias("last"))
        rows = (profiles.join(last, "dataset", "left")
                .withColumn("version", (F.coalesce(F.col("last"), F.lit(0)) + 1).cast("int"))
                .withColumn("frozen", F.lit(frozen))
                .withColumn("saved_at", F.current_timestamp()))
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in PROFILE_STORE_SCHEMA.fields])
        self._append_meta("_profiles", out, PROFILE_STORE_SCHEMA)
        return out

    def set_header_flags(self, flags: DataFrame) -> None:
        """Record the header decision of files (file_id, has_headers text)."""
        rows = flags.select(F.col("file_id").cast("long"), F.col("has_headers").cast("string"),
                            F.current_timestamp().alias("decided_at"))
        rows.write.mode("append").parquet(self._path("_file_records"))

    def drop_many(self, datasets: DataFrame) -> DataFrame:
        """Drop many datasets at once (column ``dataset``); audit stays.

        One tombstone row per live dataset is appended in one write; Parquet
        folders that belong to a single dataset and were written by this
        workspace object are deleted.  Returns dataset, versions_dropped.
        """
        live = self._live().join(datasets.select("dataset").distinct(), "dataset", "left_semi")
        counts = live.groupBy("dataset").agg(F.count(F.lit(1)).alias("versions_dropped"))
        path = self._path(f"results/dropped-{uuid.uuid4().hex[:8]}")
        counts.write.mode("errorifexists").parquet(path)
        counts = self.spark.read.parquet(path)
        stones = counts.select("dataset", F.lit(-1).alias("version"), F.lit("dropped").alias("layout"),
                               F.lit(None).cast("string").alias("path"), F.lit(None).cast("long").alias("file_id"),
                               F.lit(None).cast("long").alias("rows"), F.lit(None).cast("int").alias("columns"),
                               F.current_timestamp().alias("committed_at"))
        own = [r["path"] for r in live.where(F.col("layout") == "table").select("path").collect()
               if r["path"] in self._written]
        self._append_meta("_versions", stones, VERSIONS_SCHEMA)
        for p in own:
            self._delete_own(p)
        gone = [r[0] for r in counts.select("dataset").collect()] if self._named else []
        for dataset in filter(self._is_named, gone):
            self.spark.catalog.dropTempView(dataset)
            del self._named[dataset.lower()]
        return counts

    # ----- audit trail -----------------------------------------------------------
    def audit(self, dataset: str, version_in: int | None, version_out: int | None, action: str,
              detail: str, rows_before: int | None, rows_after: int | None) -> DataFrame:
        """Append one audit record and return it as a one-row DataFrame."""
        row = [(self._now(), dataset, version_in, version_out, action, detail, rows_before, rows_after)]
        self._append_meta("_audit", row, AUDIT_SCHEMA)
        return self.spark.createDataFrame(row, AUDIT_SCHEMA)

    def history(self, dataset: str | None = None) -> DataFrame:
        """Audit records, all or of one dataset."""
        audit = self._read_meta("_audit", AUDIT_SCHEMA)
        return audit if dataset is None else audit.where(F.col("dataset") == dataset)

    # ----- profile store ---------------------------------------------------------
    def profiles(self, dataset: str | None = None) -> DataFrame:
        store = self._read_meta("_profiles", PROFILE_STORE_SCHEMA)
        return store if dataset is None else store.where(F.col("dataset") == dataset)

    def save_profile(self, dataset: str, prof: DataFrame, samples: int, attributes: int,
                     frozen: bool = False) -> DataFrame:
        """Append a profile as a new entry (version = last stored + 1)."""
        last = (self.profiles(dataset).agg(F.max("version").alias("v")).collect()[0]["v"])
        version = (last or 0) + 1
        rows = prof.select(
            F.lit(dataset).alias("dataset"), F.lit(version).cast("int").alias("version"),
            F.lit(frozen).alias("frozen"), F.lit(samples).cast("long").alias("samples"),
            F.lit(attributes).cast("int").alias("attributes"),
            "feature", "type", "unique", "missing", "count", "mean", "stddev", "min", "max",
            "median", "usage", F.lit(self._now()).cast("timestamp").alias("saved_at"))
        self._append_meta("_profiles", rows, PROFILE_STORE_SCHEMA)
        return self.profiles(dataset).where(F.col("version") == version).drop("saved_at")

    def profile_of(self, dataset: str) -> DataFrame:
        """The stored profile to show: the latest frozen one, else the latest."""
        store = self.profiles(dataset)
        pick = store.agg(F.coalesce(F.max(F.when(F.col("frozen"), F.col("version"))),
                                    F.max("version")).alias("v")).collect()[0]["v"]
        return store.where(F.col("version") == F.lit(pick))
