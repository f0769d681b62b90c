"""Jobs over the profile store of uploaded files (``saved_profiles``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.literals import parse_profile
from tableprep.session import cut_lineage, run_folder, scratch_folder
from tableprep.sources.tables import read_table

PARSED_FIELDS = ["feature", "type", "unique", "missing", "count", "mean", "stddev", "min", "max",
                 "median", "usage"]


def _explode_parsed(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per parsed entry (position 0-based), or one row with ok false."""
    with_pos = df.select(*keep, F.col("p.ok").alias("ok"),
                         F.when(F.col("p.ok"), F.col("p.entries")).alias("entries"))
    rows = with_pos.select(*keep, "ok", F.posexplode_outer("entries").alias("position", "e"))
    return rows.where(~F.col("ok") | F.col("position").isNotNull())  # an empty list has no rows


def parse_stored(sp: DataFrame, aside: str) -> DataFrame:
    """Every stored text (original and, when set, frozen) read into rows;
    unreadable texts give one row with ok false, and are set aside with their
    stats_id in a new table at ``aside``."""
    kinds = F.array(F.struct(F.lit("original").alias("kind"), F.col("statisticsdata").alias("text")),
                    F.struct(F.lit("frozen").alias("kind"), F.col("freezed_data").alias("text")))
    texts = (sp.select("stats_id", "file_id", F.inline(kinds))
             .where(~((F.col("kind") == "frozen") & (F.coalesce(F.col("text"), F.lit("")) == ""))))
    parsed = cut_lineage(texts.withColumn("p", parse_profile(F.col("text"))), "parsed-profiles")
    parsed.where("not p.ok").select("stats_id", "file_id", "kind", "text").write.mode("errorifexists").parquet(aside)
    rows = _explode_parsed(parsed, ["stats_id", "file_id", "kind"])
    return rows.select("stats_id", "file_id", "kind", F.col("position").cast("int"), "ok",
                       *[F.col(f"e.{c}").alias(c) for c in ("feature", "type", "unique", "missing", "usage")])


def stored_profile_parse(spark, data_dir):
    """Read all stored profiles; the unreadable ones stay in a table of the run."""
    return parse_stored(read_table(spark, data_dir, "saved_profiles"),
                        f"{run_folder(spark, 'stored-profiles')}/unreadable_profiles")


def cached_profiles(sp: DataFrame) -> DataFrame:
    """Each file's first stored profile: the frozen text when set, else the
    original, read into one row per column (ok false when unreadable)."""
    first = (sp.groupBy("file_id")
             .agg(F.min_by(F.struct("stats_id", "samples", "attributes", "statisticsdata", "freezed_data"),
                           "stats_id").alias("r"))
             .select("file_id", "r.*"))
    frozen = F.coalesce(F.col("freezed_data"), F.lit("")) != ""
    chosen = first.select("file_id", "stats_id", frozen.alias("frozen"), "samples", "attributes",
                          F.when(frozen, F.col("freezed_data")).otherwise(F.col("statisticsdata")).alias("text"))
    parsed = chosen.withColumn("p", parse_profile(F.col("text")))
    rows = _explode_parsed(parsed, ["file_id", "stats_id", "frozen", "samples", "attributes"])
    return rows.select("file_id", "stats_id", "frozen", "samples", "attributes", "ok",
                       F.col("position").cast("int"), *[F.col(f"e.{c}").alias(c) for c in PARSED_FIELDS])


def cached_profile_lookup(spark, data_dir):
    return cached_profiles(read_table(spark, data_dir, "saved_profiles"))


def profile_drift(spark, data_dir):
    """Stored profile versus a fresh profile of each file's lines, per column
    name: added, removed, changed (unique, missing or type) or same.

    Both sides are one row per (file, column name), so the per-file windows
    below hold a file's columns only.
    """
    from pyspark.sql import Window

    from tableprep.plans.uploads import upload_counts
    from tableprep.sources.uploads import Uploads, with_file_facts
    saved = read_table(spark, data_dir, "saved_profiles")
    lines = with_file_facts(read_table(spark, data_dir, "csv_lines"), saved.select("file_id").distinct())
    uploads = Uploads(lines).stage(scratch_folder(spark, "profiled-uploads"))
    stored_all = cached_profiles(saved)
    stored = (stored_all.groupBy("file_id", "feature")
              .agg(F.min_by(F.struct("unique", "missing", "type"), "position").alias("s"),
                   F.max("samples").alias("ss"), F.bool_and("ok").alias("s_ok")))
    fresh = (upload_counts(uploads)
             .groupBy("file_id", "feature")
             .agg(F.min_by(F.struct("unique", "missing", "type"), "col_index").alias("f"),
                  F.max("samples").alias("fs")))
    per_file = Window.partitionBy("file_id")
    both = (stored.join(fresh, ["file_id", "feature"], "full_outer")
            .withColumn("has_s", F.max(F.col("ss").isNotNull()).over(per_file))
            .withColumn("has_f", F.max(F.col("fs").isNotNull()).over(per_file))
            .withColumn("readable", F.coalesce(F.min(F.col("s_ok")).over(per_file), F.lit(True)))
            .withColumn("stored_samples", F.max("ss").over(per_file))
            .withColumn("fresh_samples", F.max("fs").over(per_file))
            .where(F.col("has_s") & F.col("has_f") & F.col("readable")))
    status = (F.when(F.col("s").isNull(), F.lit("added"))
              .when(F.col("f").isNull(), F.lit("removed"))
              .when(~F.col("s.unique").eqNullSafe(F.col("f.unique"))
                    | ~F.col("s.missing").eqNullSafe(F.col("f.missing"))
                    | ~F.col("s.type").eqNullSafe(F.col("f.type")), F.lit("changed"))
              .otherwise(F.lit("same")))
    return both.where(F.col("feature").isNotNull()).select(
        "file_id", "feature", status.alias("status"),
        F.col("s.unique").alias("stored_unique"), F.col("f.unique").alias("fresh_unique"),
        F.col("s.missing").alias("stored_missing"), F.col("f.missing").alias("fresh_missing"),
        "stored_samples", "fresh_samples")
