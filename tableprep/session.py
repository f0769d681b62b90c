"""Session helpers: building a local session and finding shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "tableprep.workspace.dir"
RUN_CONF = "tableprep.run.name"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "tableprep", extra: dict | None = None) -> SparkSession:
    """A local session for tests and small runs (UI off, AQE on, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def workspace_root(spark: SparkSession) -> str:
    """Shared folder that holds working tables, audit and profile store.

    Taken from ``tableprep.workspace.dir`` when set, else a ``tableprep``
    folder under the session's warehouse directory.  On a cluster both must
    name shared storage visible to every executor.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tableprep"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset.

    The cluster's setting (``spark.checkpoint.dir``) always wins; only when
    nothing is configured (local runs, tests) a folder under the workspace
    root is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for lineage-cutting tables, under the cluster's
    checkpoint folder (``spark.checkpoint.dir``; one is set under the
    workspace only when the session names none, as in local runs)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tableprep/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, purpose: str):
    """Write ``df`` to a fresh scratch folder and read it back.

    Used where a job reads the same intermediate result several times: the
    written table is computed once and a lost executor re-reads files
    instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def shuffled(df):
    """``df`` for a join that must not send it whole to the driver and every task.

    Spark takes a written table for as large as its compressed files.  One that
    grows with the input may thus be many times larger than what Spark would
    broadcast.
    """
    return df.hint("merge")


def run_folder(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """A folder name under the workspace root for one job run.

    It is a fresh one, unless the job can resume (``lasting``) and the session
    names its runs in ``tableprep.run.name``: a job started again under the
    same name then goes on where it stopped.
    """
    name = spark.conf.get(RUN_CONF, None) if lasting else None
    return f"{workspace_root(spark)}/runs/{purpose}-{name or uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file systems (any Hadoop FS)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are; a single file
    becomes a one-name glob (``folder/{name}``), which the file source
    accepts without taking the file for a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path
