"""Results of the service's jobs on a few hand-made rows (all made up for the test)."""

import datetime as dt
import json

import pytest

from tableprep.plans import records, stored_profiles, uploads, working_table
from tableprep.sources.tables import CSV_FILES_SCHEMA, CSV_LINES_SCHEMA, read_table
from tableprep.sources.uploads import Uploads
from tableprep.streaming import jobs as streaming

T0 = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)
SCORES = ["id,name,score,day", "1,ann,2.5,2024-01-01", "2,bob,,2024-01-02", "2,bob,,2024-01-02",
          "3,cy,1000,2024-01-03", "4,di,3.0,2024-01-04", "5,ed,2.0,2024-01-05"]


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("service"))

    def table(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    lines = {7: SCORES, 8: ["10,x", "11,y"]}
    table("csv_lines", CSV_LINES_SCHEMA, [(f, i, line, T0) for f, ls in lines.items() for i, line in enumerate(ls, 1)])
    table("csv_files", CSV_FILES_SCHEMA, [(7, 1, "media/My Scores.v2.csv", "false", T0, 1),
                                          (8, 2, "media\\pairs.CSV", "true", T0 + DAY, 1),
                                          (9, 2, "media/never.csv", "", T0, 1)])
    table("projects", "project_id bigint, project_name string, status string",
          [(1, "one", "active"), (2, "two", " Closed "), (3, "three", "draft")])
    stored = [{"feature": f, "type": "int", "unique": 5, "missing": m, "stats": [], "usage": ""}
              for f, m in (("id", "0.0000"), ("score", "0.0000"), ("old", "0.0000"))]
    table("saved_profiles", "stats_id bigint, file_id bigint, samples bigint, attributes int, saved_at timestamp_ntz, "
          "statisticsdata string, freezed_data string",
          [(1, 7, 4, 3, T0, repr(stored), ""), (2, 8, 2, 2, T0, "[{'feature': 'cut sho", "")])
    table("usage_tags", "tag_id bigint, session_id bigint, file_id bigint, feature string, usage string, "
          "tagged_at timestamp_ntz",
          [(1, 1, 7, "name", "label", T0), (2, 2, 7, "id", "feature", T0 + DAY), (3, 2, 7, "id", "id", T0 + DAY),
           (4, 2, 7, "score", None, T0 + DAY), (5, 2, 7, "ID", "id", T0 + DAY)])
    table("audit_log", "monitor_id bigint, action string, query string, csvfileid string, tablename string",
          [(1, "dropduplicate", "q", "7", "t"), (2, "dropduplicate", "q", "7", "t"), (3, "dropduplicate", "q", "8", "t"),
           (4, "dropOutliers", "q", "7", "t")])
    table("housing_blocks", "block_id bigint, total_rooms int, district string",
          [(i, 100 if i == 10 else i, "abc"[i % 3]) for i in range(1, 11)] + [(1, 1, "b")])
    return folder


def _rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_tags_of_the_latest_session(spark, service):
    assert _rows(uploads.latest_usage_tags(spark, service), "tag_id", "known") == {
        (2, True), (3, True), (4, True), (5, False)}
    assert _rows(uploads.annotate_usage(spark, service)) == {
        (7, 0, "id", "id"), (7, 1, "name", ""), (7, 2, "score", ""), (7, 3, "day", "")}
    frozen = uploads.freeze_profile(spark, service)
    assert _rows(frozen, "feature", "type", "unique", "missing", "median", "usage") == {
        ("id", "int", 5, "0.0000", 2.0, "id"), ("name", "categorial", 5, "0.0000", None, ""),
        ("score", "double", 5, "33.3333", 2.5, ""), ("day", "date", 5, "0.0000", None, "")}


def test_uploads_as_json_and_distinct_counts(spark, service):
    shown = {(r["file_id"], r["line_no"]): json.loads(r["json"])
             for r in uploads.upload_table_preview(spark, service).collect()}
    assert len(shown) == 8
    assert shown[7, 2] == {"id": 1, "name": "ann", "score": 2.5, "day": "2024-01-01"}
    assert shown[7, 3] == {"id": 2, "name": "bob", "day": "2024-01-02"}
    assert shown[8, 1] == {"_c0": 10, "_c1": "x"}
    assert _rows(uploads.unique_count_headerless(spark, service), "file_id", "col_index", "unique") == {
        (7, 0, 5), (7, 1, 5), (7, 2, 5), (7, 3, 5), (8, 0, 1), (8, 1, 1)}


def test_header_flags_and_projects(spark, service):
    assert _rows(records.header_flag_mismatch(spark, service)) == {(7, False, True, 3), (8, True, False, -1)}
    assert _rows(records.project_rollup(spark, service)) == {
        (1, "one", 1, 1, 6, T0), (2, "two", 2, 1, 2, T0 + DAY), (3, "three", 0, 0, 0, None)}
    assert _rows(records.purge_project(spark, service)) == {
        (2, 8, "pairs_8_2_prerocessing", 1, 0), (2, 9, "never_9_2_prerocessing", 0, 0)}


def test_purged_tables_are_gone(spark, service, workspace):
    tables = {name: read_table(spark, service, name) for name in ("projects", "csv_files", "saved_profiles", "usage_tags")}
    uploads.register_uploads(workspace, Uploads(read_table(spark, service, "csv_lines")), tables["csv_files"])
    assert workspace.load("pairs_8_2_prerocessing").count() == 2
    assert records.purge(workspace, *tables.values()).count() == 2
    with pytest.raises(KeyError):
        workspace.load("pairs_8_2_prerocessing")
    assert workspace.load("My Scores_7_1_prerocessing").count() == 6
    left = spark.read.parquet(f"{workspace.root}/records/saved_profiles")
    assert _rows(left, "file_id") == {(7,)}


def test_unreadable_profiles_are_set_aside(spark, service, tmp_path):
    rows = stored_profiles.parse_stored(read_table(spark, service, "saved_profiles"), str(tmp_path / "aside"))
    assert _rows(rows.where("not ok"), "stats_id", "position") == {(2, None)}
    assert _rows(spark.read.parquet(str(tmp_path / "aside"))) == {(2, 8, "original", "[{'feature': 'cut sho")}


def test_uploads_by_name_in_sql(spark, service, workspace):
    uploads.register_uploads(workspace, Uploads(read_table(spark, service, "csv_lines")), read_table(spark, service, "csv_files"))
    assert workspace.name_uploads_in_sql("prepared") == ["My Scores_7_1_prerocessing", "pairs_8_2_prerocessing"]
    scores = "select * from `My Scores_7_1_prerocessing`"
    assert spark.sql(scores).count() == 6
    distinct = _rows(spark.sql(scores).distinct())
    uploads.drop_repeated_records(workspace)
    assert spark.sql(scores).count() == len(distinct)  # the name reads the new version
    found = {(r["working_name"], r["col_name"]): r for r in uploads.named_tables(workspace).collect()}
    assert len(found) == 6
    for (name, column), row in found.items():
        rows, filled = spark.sql(f"select count(*), count(`{column}`) from `{name}`").first()
        assert (row["rows"], row["filled"]) == (rows, filled)
        assert spark.table(f"`{name}`").columns[row["col_index"]] == column
    assert _rows(spark.sql("select dataset, version from prepared.working_tables")) == {
        ("My Scores_7_1_prerocessing", 1), ("pairs_8_2_prerocessing", 1)}
    workspace.drop_many(spark.createDataFrame([("pairs_8_2_prerocessing",)], "dataset string"))
    assert not spark.catalog.tableExists("pairs_8_2_prerocessing")


def test_datasets_after_loading(spark, service):
    assert _rows(uploads.list_datasets(spark, service)) == {
        ("My Scores_7_1_prerocessing", 0, 6), ("pairs_8_2_prerocessing", 0, 2), ("housing_blocks", 1, 10)}


def test_drift_against_the_stored_profile(spark, service):
    drift = stored_profiles.profile_drift(spark, service)
    assert _rows(drift, "file_id", "feature", "status", "stored_missing", "fresh_missing", "stored_samples",
                 "fresh_samples") == {
        (7, "id", "same", "0.0000", "0.0000", 4, 6), (7, "score", "changed", "0.0000", "33.3333", 4, 6),
        (7, "old", "removed", "0.0000", None, 4, 6), (7, "name", "added", None, "0.0000", 4, 6),
        (7, "day", "added", None, "0.0000", 4, 6)}


def test_running_action_counts(spark, service):
    assert _rows(streaming.stream_audit_action_counts(spark, service)) == {
        ("dropduplicate", 3, 2), ("dropOutliers", 1, 1)}


def test_approximate_figures_of_a_small_table(spark, service):
    assert {r[0]: r[1] for r in working_table.unique_count_approx(spark, service).collect()} == {
        "block_id": 10, "total_rooms": 10, "district": 3}
    bounds = {r["feature"]: r for r in working_table.iqr_bounds_approx(spark, service).collect()}
    # eleven values 1, 1, 2, ..., 9, 100: the third and the ninth are the quartiles
    assert tuple(bounds["total_rooms"])[1:] == (2.0, 8.0, 6.0, -7.0, 17.0)
    report = working_table.outlier_report(spark, service)
    assert _rows(report, "block_id", "total_rooms", "block_id_o", "total_rooms_o") == {(10, 100, False, True)}
