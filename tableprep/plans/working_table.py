"""Jobs over one typed working table (the surveyed housing blocks).

Each job takes a session and the folder holding the service's tables and
returns a DataFrame; jobs that rewrite the working table do so in a fresh
workspace folder so that every run starts from version 0 = the table as
given.  They are the pages of the service: profile, missing values,
duplicates, outliers, features, and the cleaning actions with their audit
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import OUTLIER_FLAG, data_columns, numeric_columns, q
from tableprep.operators import features, joint_outliers as joint, outliers, profile, quality, rows
from tableprep.session import cut_lineage, run_folder
from tableprep.sources.tables import read_table
from tableprep.workspace import Workspace

TABLE = "housing_blocks"
DUPLICATE_SUBSET = ["district", "proximity", "median_age"]


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _fresh_workspace(spark: SparkSession, purpose: str, data_dir: str) -> Workspace:
    ws = Workspace(spark, run_folder(spark, purpose))
    ws.create(TABLE, _table(spark, data_dir))
    return ws


# ----- profile page ---------------------------------------------------------------
def table_shape(spark, data_dir):
    return profile.table_shape(_table(spark, data_dir))


def null_counts(spark, data_dir):
    return profile.null_counts(_table(spark, data_dir))


def missing_report(spark, data_dir):
    return profile.missing_report(_table(spark, data_dir))


def unique_count_exact(spark, data_dir):
    return profile.unique_counts(_table(spark, data_dir), "exact")


def unique_count_approx(spark, data_dir):
    return profile.unique_counts(_table(spark, data_dir), "approx")


def column_types(spark, data_dir):
    return profile.column_types(_table(spark, data_dir), "exact")


def column_types_approx(spark, data_dir):
    return profile.column_types(_table(spark, data_dir), "approx")


def summary_stats_numeric(spark, data_dir):
    return profile.summary_numeric(_table(spark, data_dir))


def summary_strings(spark, data_dir):
    return profile.summary_strings(_table(spark, data_dir))


def median_exact(spark, data_dir):
    return profile.medians(_table(spark, data_dir), "exact")


def median_approx(spark, data_dir):
    return profile.medians(_table(spark, data_dir), "approx")


def quartiles_exact(spark, data_dir):
    df = _table(spark, data_dir)
    return outliers.quartiles(df, numeric_columns(df), "exact")


def quartiles_approx(spark, data_dir):
    df = _table(spark, data_dir)
    qs = outliers.quartiles(df, numeric_columns(df), "approx")
    return qs.select("feature", F.col("q1").alias("q1_est"), F.col("q3").alias("q3_est"))


def profile_table(spark, data_dir):
    return profile.profile(_table(spark, data_dir))


# ----- outlier page -----------------------------------------------------------------
def iqr_bounds(spark, data_dir):
    return outliers.iqr_bounds(_table(spark, data_dir), method="exact")


def iqr_bounds_approx(spark, data_dir):
    return outliers.iqr_bounds(_table(spark, data_dir), method="approx")


def outlier_flags(spark, data_dir):
    return outliers.outlier_flags(_table(spark, data_dir))


def outlier_rows(spark, data_dir):
    return outliers.outlier_rows(_table(spark, data_dir))


def drop_outliers(spark, data_dir):
    return outliers.drop_outliers(_table(spark, data_dir))


def outlier_share_by_column(spark, data_dir):
    return outliers.outlier_share(_table(spark, data_dir))


def joint_outliers(spark, data_dir):
    """Blocks whose values are each usual but do not fit together."""
    blocks = _table(spark, data_dir)
    measured = [c for c in numeric_columns(blocks) if c != "block_id"]
    return joint.joint_outliers(blocks.select("block_id", *measured), measured)


def outlier_report(spark, data_dir):
    """Flag rows with sketch quartiles (5 % allowance), store the row flag as
    the next version of the working table, and show the flagged rows."""
    ws = _fresh_workspace(spark, "outlier-report", data_dir)
    current = ws.load(TABLE)
    fence_list = outliers.fences(current, method="approx")
    flagged = outliers.apply_fences(current, fence_list)
    stored = flagged.select(*[q(c) for c in data_columns(current)], F.col(OUTLIER_FLAG))
    version = ws.commit(TABLE, stored)
    kept = ws.load(TABLE, version)
    shown = outliers.apply_fences(kept, fence_list)
    return shown.where(F.col(OUTLIER_FLAG)).drop(OUTLIER_FLAG)


# ----- duplicates page ----------------------------------------------------------------
def duplicate_count(spark, data_dir):
    return quality.duplicate_count(_table(spark, data_dir))


def duplicate_count_subset(spark, data_dir):
    return quality.duplicate_count(_table(spark, data_dir), DUPLICATE_SUBSET)


def drop_duplicates(spark, data_dir):
    return quality.drop_duplicates(_table(spark, data_dir))


def duplicate_report(spark, data_dir):
    return quality.duplicate_report(_table(spark, data_dir))


# ----- rows for pages -----------------------------------------------------------------
def json_rows(spark, data_dir):
    return rows.json_rows(_table(spark, data_dir))


def preview_rows(spark, data_dir):
    return rows.preview(_table(spark, data_dir), rows.PREVIEW_ROWS)


# ----- features page ------------------------------------------------------------------
def hash_features(spark, data_dir):
    return features.hash_features(_table(spark, data_dir))


def scale_features(spark, data_dir):
    hashed = features.hash_features(_table(spark, data_dir))
    scaled, _ = features.scale_features(hashed)
    return scaled


def hash_and_scale_features(spark, data_dir):
    """Hash the current working table, fit the scaler, keep the fitted model
    beside the dataset for later rows, and return the scaled rows."""
    ws = _fresh_workspace(spark, "features", data_dir)
    current = ws.load(TABLE)
    hashed = features.hash_features(current)
    scaled, model = features.scale_features(hashed)
    model.stage().write().overwrite().save(f"{ws.root}/models/{TABLE}-scaler")
    return scaled


# ----- cleaning actions with versions and audit ---------------------------------------------
def commit_version(spark, data_dir):
    """Commit the table with its columns reversed: columns match by name."""
    ws = _fresh_workspace(spark, "commit", data_dir)
    src = _table(spark, data_dir)
    reversed_cols = src.select(*[q(c) for c in reversed(src.columns)])
    version = ws.commit(TABLE, reversed_cols)
    return ws.load(TABLE, version)


def drop_duplicates_commit(spark, data_dir):
    ws = _fresh_workspace(spark, "dedupe", data_dir)
    return _dedupe_commit(ws)


def _dedupe_commit(ws: Workspace) -> DataFrame:
    current = ws.load(TABLE)
    version = ws.commit(TABLE, quality.drop_duplicates(current, keep_flag=True),
                        action="dropduplicate", detail="select distinct over all columns")
    return ws.load(TABLE, version)


def drop_outliers_commit(spark, data_dir):
    ws = _fresh_workspace(spark, "drop-outliers", data_dir)
    current = ws.load(TABLE)
    version = ws.commit(TABLE, outliers.drop_outliers(current), action="dropOutliers",
                        detail="rows outside exact interquartile fences removed")
    return ws.load(TABLE, version)


def load_dataset_version(spark, data_dir):
    ws = _fresh_workspace(spark, "load", data_dir)
    _dedupe_commit(ws)
    return ws.load(TABLE, 0)


def add_flag_column(spark, data_dir):
    ws = _fresh_workspace(spark, "flag", data_dir)
    current = ws.load(TABLE)
    version = ws.commit(TABLE, outliers.with_outlier_flag(current))
    return ws.load(TABLE, version)


def drop_dataset(spark, data_dir):
    ws = _fresh_workspace(spark, "drop", data_dir)
    _dedupe_commit(ws)
    dropped, existed = ws.drop(TABLE)
    return spark.createDataFrame([(TABLE, dropped, existed)],
                                 "dataset string, versions_dropped int, existed boolean")


def audit_append(spark, data_dir):
    ws = _fresh_workspace(spark, "audit", data_dir)
    _dedupe_commit(ws)
    return ws.history(TABLE).where(F.col("action") == "dropduplicate")


def save_profile(spark, data_dir):
    ws = _fresh_workspace(spark, "save-profile", data_dir)
    current = ws.load(TABLE)
    shape = profile.table_shape(current).collect()[0]
    return ws.save_profile(TABLE, profile.profile(current), shape["samples"], shape["attributes"])


def clean_then_profile(spark, data_dir):
    """Profile after removing duplicate rows, then outlier rows (fences
    computed on the de-duplicated rows); types stay those of the table."""
    src = _table(spark, data_dir)
    types = {r["feature"]: r["type"] for r in profile.column_types(src).collect()}
    # the de-duplicated rows are read by the quantile passes and the profile
    deduped = cut_lineage(quality.drop_duplicates(src), "clean-then-profile")
    cleaned = outliers.drop_outliers(deduped)
    return profile.profile(cleaned, types=types)
