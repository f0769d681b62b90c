"""Jobs answer from the current input, also within one session."""

import datetime as dt

import pytest

from tableprep.plans import uploads
from tableprep.sources.tables import CSV_LINES_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def _write(spark, folder, lines):
    rows = [(1, i, line, T0) for i, line in enumerate(lines, start=1)]
    spark.createDataFrame(rows, CSV_LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/csv_lines.parquet")


@pytest.mark.parametrize("first, second, names", [(["a,b", "1,x", "2,y"], ["3,p", "4,q"], ["_c0", "_c1"])])
def test_rewritten_lines_give_new_answers(spark, tmp_path, first, second, names):
    _write(spark, tmp_path, first)
    assert uploads.csv_header_vote(spark, str(tmp_path)).first()["has_header"]
    assert [r["col_name"] for r in uploads.csv_infer_types(spark, str(tmp_path)).orderBy("col_index").collect()] == ["a", "b"]
    _write(spark, tmp_path, second)
    assert not uploads.csv_header_vote(spark, str(tmp_path)).first()["has_header"]
    assert [r["col_name"] for r in uploads.csv_infer_types(spark, str(tmp_path)).orderBy("col_index").collect()] == names
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_stopped_load_leaves_no_doubled_columns(spark, workspace):
    from tests.test_upload_workspace import _inputs
    from tableprep.plans.uploads import register_uploads
    u, files = _inputs(spark)
    # what a load that stopped before its catalog rows leaves behind
    u.columns().selectExpr("*", "'stopped' as batch").write.parquet(f"{workspace.root}/_upload_schemas")
    register_uploads(workspace, u, files)
    assert workspace.load("My Scores_7_1_prerocessing").columns == ["id", "name", "score", "day"]


def test_reloaded_dataset_is_audited_again(spark, workspace):
    from tests.test_upload_workspace import _inputs
    from tableprep.plans.uploads import prepare_uploads
    u, files = _inputs(spark)
    name = "My Scores_7_1_prerocessing"
    prepare_uploads(workspace, u, files)
    assert workspace.history(name).count() == 2
    workspace.drop(name)
    prepare_uploads(workspace, u, files)
    assert workspace.history(name).count() == 4
