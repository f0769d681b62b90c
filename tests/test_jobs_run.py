"""Every upload and record job runs on the small tables and keeps its laws."""

import os

from pyspark.sql import functions as F

from tableprep.plans import records, stored_profiles, uploads


def _dir(root):
    return os.path.join(root, "sf0.001")


def test_upload_jobs_agree(spark, data_root):
    d = _dir(data_root)
    shapes = {r["file_id"]: r for r in uploads.csv_file_shapes(spark, d).collect()}
    dups = {r["file_id"]: r for r in uploads.duplicate_lines_by_file(spark, d).collect()}
    assert set(shapes) == set(dups)
    for fid, s in shapes.items():
        assert dups[fid]["records"] == s["samples"]
    prof = uploads.profile_upload(spark, d)
    for r in prof.collect():
        assert r["samples"] == shapes[r["file_id"]]["samples"]
        assert r["count"] <= r["samples"]
    prep = {r["file_id"]: r for r in uploads.prepare_upload_end_to_end(spark, d).collect()}
    for fid, r in prep.items():
        assert r["rows_loaded"] == shapes[fid]["samples"]
        assert r["rows_deduplicated"] == dups[fid]["distinct_records"]
        assert r["rows_clean"] <= r["rows_deduplicated"]


def test_stored_profiles_and_records(spark, data_root):
    d = _dir(data_root)
    parsed = stored_profiles.stored_profile_parse(spark, d)
    assert parsed.where(F.col("ok") & F.col("position").isNull()).count() == 0
    cached = stored_profiles.cached_profile_lookup(spark, d)
    assert cached.select("file_id").distinct().count() == \
        spark.read.parquet(os.path.join(d, "saved_profiles.parquet")).select("file_id").distinct().count()
    rollup = records.project_rollup(spark, d)
    assert rollup.count() == spark.read.parquet(os.path.join(d, "projects.parquet")).count()
