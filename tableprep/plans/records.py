"""Jobs over the service's records: audit trail, projects and file records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.session import run_folder, scratch_folder
from tableprep.sources.tables import read_table
from tableprep.workspace import Workspace


def file_id_of(text: Column) -> Column:
    """A stored file id text read as a decimal integer after trimming
    blanks; null when it is not one (or does not fit 64 bits)."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def audit_history(spark, data_dir):
    """Every audit record in one form: monitor_id, action, file_id, tablename, query."""
    log = read_table(spark, data_dir, "audit_log")
    return log.select("monitor_id", "action", file_id_of(F.col("csvfileid")).alias("file_id"),
                      "tablename", "query")


def audit_actions_by_file(spark, data_dir):
    """Per file: destructive actions by kind, all actions, and the latest one."""
    log = read_table(spark, data_dir, "audit_log")
    return (log.groupBy(file_id_of(F.col("csvfileid")).alias("file_id"))
            .agg(F.count_if(F.col("action") == "dropduplicate").alias("n_dropduplicate"),
                 F.count_if(F.col("action") == "dropOutliers").alias("n_dropoutliers"),
                 F.count(F.lit(1)).alias("n_actions"),
                 F.max_by("action", "monitor_id").alias("last_action")))


def project_rollup(spark, data_dir):
    """Per project: files, profiled files, records of its files and last upload."""
    from tableprep.plans.uploads import _shapes_all, _uploads
    projects = read_table(spark, data_dir, "projects")
    files = read_table(spark, data_dir, "csv_files")
    shapes = _shapes_all(_uploads(spark, data_dir)).select("file_id", "samples")
    per_file = files.join(shapes, "file_id", "left")
    per_project = (per_file.groupBy("project_id")
                   .agg(F.count(F.lit(1)).alias("n_files"),
                        F.count_if(F.col("has_headers").isin("true", "false")).alias("n_profiled"),
                        F.coalesce(F.sum("samples"), F.lit(0)).alias("records"),
                        F.max("uploaded_at").alias("last_upload")))
    return (projects.join(per_project, "project_id", "left")
            .select("project_id", "project_name",
                    F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce(F.col("n_profiled"), F.lit(0)).cast("long").alias("n_profiled"),
                    F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
                    "last_upload"))


def header_flag_mismatch(spark, data_dir):
    """Files whose stored header flag disagrees with a fresh header vote."""
    from tableprep.plans.uploads import _uploads
    files = (read_table(spark, data_dir, "csv_files")
             .where(F.col("has_headers").isin("true", "false"))
             .select("file_id", (F.col("has_headers") == "true").alias("stored")))
    votes = _uploads(spark, data_dir).votes
    return (files.join(votes, "file_id")
            .where(F.col("stored") != F.col("has_header"))
            .select("file_id", "stored", F.col("has_header").alias("voted"), "vote"))


def closed_project_files(projects: DataFrame, files: DataFrame, profiles: DataFrame,
                         tags: DataFrame) -> DataFrame:
    """Files of closed projects with their working name and record counts."""
    from tableprep.plans.uploads import working_names
    closed = projects.where(F.lower(F.trim(F.col("status"))) == "closed").select("project_id")
    doomed = working_names(files.join(closed, "project_id", "left_semi"))
    n_prof = profiles.groupBy("file_id").agg(F.count(F.lit(1)).alias("profiles_removed"))
    n_tags = tags.groupBy("file_id").agg(F.count(F.lit(1)).alias("tags_removed"))
    return (doomed.join(n_prof, "file_id", "left").join(n_tags, "file_id", "left")
            .select("project_id", "file_id", "working_name",
                    F.coalesce(F.col("profiles_removed"), F.lit(0)).cast("long").alias("profiles_removed"),
                    F.coalesce(F.col("tags_removed"), F.lit(0)).cast("long").alias("tags_removed")))


def purge(ws: Workspace, projects: DataFrame, files: DataFrame, profiles: DataFrame, tags: DataFrame) -> DataFrame:
    """Remove everything of closed projects but their audit trail.

    Working tables of the files are dropped in the workspace (all versions);
    the file, profile and tag records are rewritten without the purged
    files as the workspace's current record tables.
    """
    spark = ws.spark
    doomed = closed_project_files(projects, files, profiles, tags)
    path = f"{ws.root}/results/purged-{uuid.uuid4().hex[:8]}"
    doomed.write.mode("errorifexists").parquet(path)
    doomed = spark.read.parquet(path)
    ws.drop_many(doomed.select(F.col("working_name").alias("dataset")))
    gone = doomed.select("file_id")
    for name, table in (("csv_files", files), ("saved_profiles", profiles), ("usage_tags", tags)):
        table.join(gone, "file_id", "left_anti").write.mode("overwrite").parquet(f"{ws.root}/records/{name}")
    return doomed


def purge_project(spark, data_dir):
    """Load the uploads of closed projects and purge these projects."""
    from tableprep.plans.uploads import register_uploads
    from tableprep.sources.uploads import Uploads, with_file_facts
    projects, files, profiles, tags = (read_table(spark, data_dir, name)
                                       for name in ("projects", "csv_files", "saved_profiles", "usage_tags"))
    ws = Workspace(spark, run_folder(spark, "purge"))
    closed = closed_project_files(projects, files, profiles, tags).select("file_id")
    lines = with_file_facts(read_table(spark, data_dir, "csv_lines"), closed)
    register_uploads(ws, Uploads(lines).stage(scratch_folder(spark, "closed-uploads")), files)
    return purge(ws, projects, files, profiles, tags)
