import pytest
from pyspark.sql import functions as F


def test_versions_audit_and_drop(spark, workspace):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "x int, s string")
    assert workspace.create("my data.v1", df) is True
    assert workspace.create("my data.v1", df) is False          # kept, not replaced
    swapped = df.select("s", "x").distinct()
    v = workspace.commit("my data.v1", swapped, action="dropduplicate")
    assert v == 1
    assert workspace.load("my data.v1").columns == ["x", "s"]     # matched by name
    assert workspace.load("my data.v1").count() == 2
    assert workspace.load("my data.v1", 0).count() == 3           # old version readable
    audit = workspace.history("my data.v1").collect()
    assert len(audit) == 1 and (audit[0]["rows_before"], audit[0]["rows_after"]) == (3, 2)
    listed = {r["dataset"]: (r["current_version"], r["rows"]) for r in workspace.datasets().collect()}
    assert listed == {"my data.v1": (1, 2)}
    assert workspace.drop("my data.v1") == (2, True)
    assert workspace.drop("my data.v1") == (0, False)
    assert workspace.history("my data.v1").count() == 1           # audit kept
    with pytest.raises(KeyError):
        workspace.load("my data.v1")


def test_failed_write_changes_nothing(spark, workspace):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    workspace.create("t", df)
    bad = df.select(F.expr("cast(x div 0 as int)").alias("x"))   # fails while the files are written
    with pytest.raises(Exception):
        workspace.commit("t", bad, action="dropOutliers")
    assert workspace.current_version("t") == 0
    assert workspace.history("t").count() == 0


def test_profile_store_versions(spark, workspace):
    from tableprep.operators import profile
    df = spark.createDataFrame([(1, "a"), (2, None)], "x int, s string")
    first = workspace.save_profile("t", profile.profile(df), 2, 2)
    second = workspace.save_profile("t", profile.profile(df), 2, 2, frozen=True)
    assert {r["version"] for r in first.collect()} == {1}
    assert {r["version"] for r in second.collect()} == {2}
    assert workspace.profiles("t").count() == 4
    assert {r["frozen"] for r in workspace.profile_of("t").collect()} == {True}
