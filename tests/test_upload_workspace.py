import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tableprep.operators import features, outliers, profile
from tableprep.plans.uploads import (freeze_cleaned, hash_and_scale_records, named_tables, prepare_uploads, register_uploads,
                                     replay_actions, report_outliers)
from tableprep.sources.tables import CSV_FILES_SCHEMA, CSV_LINES_SCHEMA
from tableprep.sources.uploads import Uploads
from tableprep.workspace import Workspace
from tests.compare import normalise

T0 = dt.datetime(2025, 1, 1)
FILES = {
    7: ["id,name,score,day", "1,ann,2.5,2024-01-01", "2,bob,,2024-01-02", "2,bob,,2024-01-02",
        "3,cy,1000,2024-01-03", "4,di,3.0,2024-01-04", "5,ed,2.0,2024-01-05"],
    8: ["10,x", "11,y"],
}


def _inputs(spark):
    lines = spark.createDataFrame(
        [(f, i, line, T0) for f, ls in FILES.items() for i, line in enumerate(ls, start=1)], CSV_LINES_SCHEMA)
    files = spark.createDataFrame(
        [(7, 1, "media/uploads/My Scores.v2.csv", None, T0, 10), (8, 1, "media\\uploads\\pairs.CSV", "true", T0, 5)],
        CSV_FILES_SCHEMA)
    return Uploads(lines), files


def test_register_then_load_typed_table(spark, workspace):
    u, files = _inputs(spark)
    first = {r["file_id"]: r for r in register_uploads(workspace, u, files).collect()}
    assert first[7]["working_name"] == "My Scores_7_1_prerocessing" and first[7]["created"]
    again = {r["file_id"]: r["created"] for r in register_uploads(workspace, u, files).collect()}
    assert again == {7: False, 8: False}                      # existing working tables are kept
    t = workspace.load("My Scores_7_1_prerocessing")
    assert t.dtypes == [("id", "int"), ("name", "string"), ("score", "double"), ("day", "date")]
    assert t.count() == 6
    assert t.where(F.col("score").isNull()).count() == 2
    pairs = workspace.load("pairs_8_1_prerocessing")
    assert pairs.columns == ["_c0", "_c1"] and pairs.count() == 2


def test_prepare_versions_and_rerun(spark, workspace):
    u, files = _inputs(spark)
    out = {r["file_id"]: r for r in prepare_uploads(workspace, u, files).collect()}
    assert (out[7]["rows_loaded"], out[7]["rows_deduplicated"], out[7]["rows_clean"]) == (6, 5, 4)
    audit_rows = workspace.history().count()
    again = {r["file_id"]: r for r in prepare_uploads(workspace, u, files).collect()}
    assert again[7]["rows_clean"] == 4
    assert workspace.history().count() == audit_rows          # a rerun adds no audit records
    assert workspace.load("My Scores_7_1_prerocessing").count() == 4
    assert workspace.load("My Scores_7_1_prerocessing", 0).count() == 6


def test_outlier_report_lists_values_and_flags_records(spark, workspace):
    u, files = _inputs(spark)
    found = report_outliers(workspace, u, files).collect()
    assert [tuple(r) for r in found] == [(7, 5, 2, "score", 1000.0, 2.0, 3.0, 0.5, 4.5)]
    table = workspace.load("My Scores_7_1_prerocessing")
    assert table.columns == ["id", "name", "score", "day", "is_outlier"]
    assert {(r["id"], r["is_outlier"]) for r in table.collect()} == {
        (1, False), (2, False), (3, True), (4, False), (5, False)}
    assert table.count() == 6 and workspace.load("pairs_8_1_prerocessing").where("is_outlier").count() == 0


def test_vectors_of_uploads_equal_those_of_each_table(spark, workspace):
    u, files = _inputs(spark)
    found = {(r["file_id"], r["line_no"]): r for r in hash_and_scale_records(workspace, u, files).collect()}
    assert len(found) == 8
    register_uploads(workspace, u, files)
    for file_id, name in ((7, "My Scores_7_1_prerocessing"), (8, "pairs_8_1_prerocessing")):
        hashed = features.hash_features(workspace.load(name))
        rows = features.scale_features(hashed)[0].select(hashed.columns[0], "features", "scaled").collect()
        first = 2 if file_id == 7 else 1
        expected = sorted((r for r in rows), key=lambda r: r[0])
        for line_no, want in enumerate(expected, start=first):
            got = found[file_id, line_no]
            assert got["features"] == want["features"]
            assert got["scaled"].toArray() == pytest.approx(want["scaled"].toArray())


def test_vectors_of_odd_uploads(spark, workspace):
    lines = spark.createDataFrame([(1, i, line, T0) for i, line in enumerate(["a.b,d", "1,2024-01-01", "NaN,", ",2024-01-02"])]
                                  + [(2, 5, "2024-01-01", T0), (3, 1, "7,true", T0)], CSV_LINES_SCHEMA)
    files = spark.createDataFrame([(i, 1, "f.csv", None, T0, 1) for i in (1, 2, 3)], CSV_FILES_SCHEMA)
    got = {(r["file_id"], r["line_no"]): r for r in hash_and_scale_records(workspace, Uploads(lines), files).collect()}
    filled = {k: (list(r["features"].values), list(r["scaled"].values)) for k, r in got.items()}
    assert set(filled) == {(1, 1), (1, 2), (1, 3), (2, 5), (3, 1)}
    assert filled[1, 1][0] == [1.0] and all(map(math.isnan, (*filled[1, 1][1], *filled[1, 2][0])))
    assert filled[1, 3] == filled[2, 5] == ([], [])          # dates and missing cells add nothing
    assert sorted(filled[3, 1][0]) == [1.0, 7.0] and filled[3, 1][1] == [0.0, 0.0]   # a single record has no spread
    none = hash_and_scale_records(workspace, Uploads(lines.limit(0)), files)
    assert none.count() == 0 and none.columns == ["file_id", "line_no", "features", "scaled"]


def test_infinite_quartiles_leave_nothing_outside(spark):
    df = spark.createDataFrame([(float("inf"),)] * 5 + [(1.0,)], "x double")
    assert outliers.outlier_rows(df).count() == 0
    assert outliers.outlier_share(df).where("feature = 'x'").first()["flagged"] == 0


def test_frozen_profile_of_the_cleaned_table(spark, workspace):
    u, files = _inputs(spark)
    tags = spark.createDataFrame([(1, 1, 7, "score", "label", T0), (2, 2, 7, "id", "id", T0 + dt.timedelta(days=1))],
                                 "tag_id bigint, session_id bigint, file_id bigint, feature string, usage string, "
                                 "tagged_at timestamp_ntz")
    frozen = {r["feature"]: r for r in freeze_cleaned(workspace, u, files, tags).collect()}
    assert {f: (r["unique"], r["count"], r["usage"], r["samples"]) for f, r in frozen.items()} == {
        "id": (4, 4, "id", 4), "name": (4, 4, "", 4), "score": (4, 3, "", 4), "day": (4, 4, "", 4)}
    assert (frozen["score"]["median"], frozen["score"]["max"], frozen["score"]["missing"]) == (2.5, "3.0", "25.0000")
    stored = workspace.profile_of("My Scores_7_1_prerocessing")
    assert {r["feature"]: r["usage"] for r in stored.collect()}["id"] == "id"


def test_freeze_of_untouched_table_equals_profile_but_usage(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, float("nan")), (2, "b", 1.0)], "i int, s string, d double")
    base = profile.profile(df)
    tags = spark.createDataFrame([("i", "id")], "feature string, usage string")
    frozen = profile.freeze_profile(df, base, tags)
    strip = [c for c in base.columns if c != "usage"]
    assert normalise(frozen.select(*strip).collect()) == normalise(base.select(*strip).collect())


def test_replayed_actions_give_row_counts(spark, workspace):
    u, files = _inputs(spark)
    log = spark.createDataFrame([(5, 7, "dropOutliers"), (2, 7, "dropduplicate"), (9, 7, "dropduplicate"), (3, 8, "other"),
                                 (4, 99, "dropduplicate")], "monitor_id bigint, file_id bigint, action string")
    assert {tuple(r) for r in replay_actions(workspace, u, files, log).collect()} == {
        (2, 7, 1, "dropduplicate", 6, 5), (5, 7, 2, "dropOutliers", 5, 4), (9, 7, 3, "dropduplicate", 4, 4),
        (3, 8, 1, "other", 2, 2)}
    assert workspace.load("My Scores_7_1_prerocessing").count() == 4 and workspace.history().count() == 0


def test_names_in_sql_follow_the_current_version(spark, workspace):
    name = "My table v1.2"
    workspace.create(name, spark.range(5))
    workspace.name_in_sql(name)
    assert spark.table(f"`{name}`").count() == 5
    workspace.commit(name, spark.range(3))
    assert spark.sql(f"select count(*) from `{name}`").first()[0] == 3
    assert name.lower() in [t.name.lower() for t in spark.catalog.listTables()]
    workspace.create(name.upper(), spark.range(2))
    with pytest.raises(ValueError, match="case"):
        workspace.name_in_sql(name.upper())
    workspace.drop(name)
    assert name.lower() not in [t.name.lower() for t in spark.catalog.listTables()]


def test_names_are_gathered_once_for_all_uploads(spark, workspace, monkeypatch):
    u, files = _inputs(spark)
    register_uploads(workspace, u, files)
    gathered, names = [], Workspace.named_in_sql.fget
    monkeypatch.setattr(Workspace, "named_in_sql", property(lambda ws: gathered.append(ws) or names(ws)))
    found = {(r["working_name"], r["col_index"]): (r["type"], r["rows"], r["filled"]) for r in named_tables(workspace).collect()}
    assert found["My Scores_7_1_prerocessing", 2] == ("double", 6, 4) and found["pairs_8_1_prerocessing", 1] == ("string", 2, 2)
    assert len(found) == 6 and len(gathered) == 1            # not once for every table
    workspace.name_uploads_in_sql()
    workspace.drop("pairs_8_1_prerocessing")
    assert workspace.named_in_sql == {"My Scores_7_1_prerocessing"}
