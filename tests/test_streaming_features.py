import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import SparseVector, Vectors

from tableprep.operators import features
from tableprep.sources.tables import CSV_LINES_SCHEMA
from tableprep.streaming import jobs

T0 = dt.datetime(2025, 1, 1)


def _chunk(spark, rows, folder, name):
    spark.createDataFrame(rows, CSV_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_survives_restart_and_drops_copies(spark, tmp_path):
    source = str(tmp_path / "source")
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    first = [(1, i, f"a{i}", T0) for i in range(1, 6)]
    _chunk(spark, first, source, "part1")
    jobs.ingest_lines(spark, f"{source}/*", raw, ckpt)
    assert jobs.raw_lines(spark, raw).count() == 5
    # a chunk delivered again, a late line and new lines arrive after a restart
    early = (1, 4, "a4", T0 - dt.timedelta(hours=5))  # an earlier copy that comes last
    again = first[:3] + [early] + [(1, 9, "late", T0 + dt.timedelta(days=3)), (2, 1, "b", T0)]
    _chunk(spark, again, source, "part2")
    jobs.ingest_lines(spark, f"{source}/*", raw, ckpt)
    got = jobs.raw_lines(spark, raw)
    assert got.count() == 7
    assert got.where("file_id = 1 and line_no = 4").first()["received_at"] == early[3]
    assert got.groupBy("file_id", "line_no").count().where("count > 1").count() == 0


def test_running_line_counts(spark, tmp_path):
    source = str(tmp_path / "source")
    _chunk(spark, [(1, 1, "a", T0), (1, 2, "\r", T0), (1, 2, "\r", T0)], source, "p1")
    _chunk(spark, [(1, 3, "b", T0 + dt.timedelta(hours=5))], source, "p2")
    target, ckpt = str(tmp_path / "res"), str(tmp_path / "ckpt")
    jobs.line_counts(spark, f"{source}/*", target, ckpt)
    _chunk(spark, [(1, 1, "a", T0 - dt.timedelta(hours=1))], source, "p3")
    jobs.line_counts(spark, f"{source}/*", target, ckpt)
    r = jobs.latest_line_counts(spark, target).collect()[0]
    assert r["first_received"] == T0 - dt.timedelta(hours=1)
    assert (r["lines"], r["blank_lines"]) == (3, 1)
    assert r["last_received"] == T0 + dt.timedelta(hours=5)


def test_hash_and_scale(spark):
    rows = [(1.0, 0, True, "x", None), (3.0, 0, False, "y", dt.date(2024, 1, 1)), (None, 0, None, None, None)]
    df = spark.createDataFrame(rows, "n double, z int, b boolean, s string, d date")
    assert features.hashable_columns(df) == ["n", "z", "b", "s"]
    hashed = features.hash_features(df, num_features=1 << 10)
    vecs = [r["features"] for r in hashed.collect()]
    assert all(isinstance(v, SparseVector) and v.size == 1024 for v in vecs)
    assert len(vecs[0].indices) == 4            # n, z (explicit 0), b=true, s=x
    assert len(vecs[2].indices) == 1            # only z: nulls add nothing
    scaled, model = features.scale_features(hashed)
    dense = np.array([v.toArray() for v in vecs])
    std = dense.std(axis=0, ddof=1)
    for r in scaled.collect():
        want = np.where(std > 0, r["features"].toArray() / np.where(std > 0, std, 1), 0.0)
        assert np.allclose(r["scaled"].toArray(), want)
    assert math.isclose(model.std.toArray().max(), std.max())


def test_scaling_equals_standard_scaler(spark):
    vectors = [Vectors.sparse(8, {0: 1.5, 3: 1e9}), Vectors.sparse(8, {3: 1e9 + 1, 5: float("nan")}),
               Vectors.sparse(8, {0: -2.0, 3: 1e9 + 2}), Vectors.sparse(8, {}), Vectors.sparse(8, {6: 0.0})]
    dense = [Vectors.dense(1.0, 2.0, 0.0), Vectors.dense(3.0, 9.0, -1e9), Vectors.sparse(3, {1: 4.0})]
    for rows in (vectors, vectors[:3], vectors[:1], vectors[3:4], dense):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], ["i", "features"])
        scaled, _ = features.scale_features(df)
        want = StandardScaler(inputCol="features", outputCol="scaled").fit(df).transform(df)
        for a, b in zip(scaled.orderBy("i").collect(), want.orderBy("i").collect()):
            assert np.allclose(a["scaled"].toArray(), b["scaled"].toArray(), rtol=1e-6, equal_nan=True)


def test_names_with_a_dot_are_refused(spark):
    with pytest.raises(ValueError, match="a.b"):
        features.hash_features(spark.createDataFrame([(1,)], "`a.b` int"))


def test_stream_profile_equals_batch_after_restart(spark, tmp_path):
    from tableprep.plans.uploads import upload_profiles
    from tableprep.sources.uploads import Uploads
    from tests.compare import normalise
    source, folder = str(tmp_path / "source"), str(tmp_path / "run")
    lines = [(1, 1, "a,b,c", T0), (1, 2, "1,x,2.5", T0), (1, 3, "2,y,", T0), (2, 1, "7,8", T0),
             (2, 2, "9,10", T0), (1, 4, "3,x,1.5", T0), (2, 3, "11,12", T0)]
    _chunk(spark, lines[:4], source, "c1")
    jobs.profile_uploads_stream(spark, f"{source}/*", folder)
    # a re-delivered chunk and a line arriving days late, after a restart
    late = (1, 5, "4,z,9.5", T0 + dt.timedelta(days=2))
    _chunk(spark, lines[2:] + [late], source, "c2")
    jobs.profile_uploads_stream(spark, f"{source}/*", folder)
    got = jobs.latest_snapshot(spark, f"{folder}/profiles")
    everything = spark.createDataFrame(lines + [late], CSV_LINES_SCHEMA)
    want = upload_profiles(Uploads(everything)).select(*got.columns)
    assert normalise(got.collect()) == normalise(want.collect())


def test_stored_counts_have_one_file_for_each_small_part(spark, tmp_path):
    source, folder = str(tmp_path / "source"), tmp_path / "profiles"
    _chunk(spark, [(f, i, f"{i},{f}-{i}", T0) for f in range(30) for i in range(1, 20)], source, "p1")
    jobs.profile_uploads_stream(spark, f"{source}/*", str(folder))
    parts = list((folder / "counts" / "batch=0").glob("part=*"))
    assert len(parts) > 20 and all(len(list(p.glob("part-*"))) == 1 for p in parts)
    assert spark.read.parquet(str(folder / "profiles")).count() == 60
