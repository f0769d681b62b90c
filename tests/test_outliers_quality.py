from pyspark.sql import functions as F

from tableprep.operators import outliers, quality


def _outlier_frame(spark):
    rows = [(float(v), 5.0, "s") for v in range(1, 9)]
    rows += [(-4.0, 5.0, "on lower fence"), (12.0, 5.0, "on upper fence"),
             (-4.5, 5.0, "below"), (12.5, 5.0, "above"), (None, 5.0, "null"), (float("nan"), 5.0, "nan")]
    return spark.createDataFrame(rows, "v double, k double, s string")


def test_fences_and_flags(spark):
    df = _outlier_frame(spark)
    b = {r["feature"]: r for r in outliers.iqr_bounds(df).collect()}
    q1, q3 = b["v"]["q1"], b["v"]["q3"]
    # 12 values (null, NaN left out): ranks 3 and 9 of -4.5, -4, 1..8, 12, 12.5
    assert (q1, q3) == (1.0, 7.0)
    flagged = {r["s"]: r["is_outlier"] for r in outliers.outlier_flags(df).collect()}
    lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert flagged["null"] is False and flagged["nan"] is False
    assert flagged["below"] == (-4.5 < lower) and flagged["above"] == (12.5 > upper)
    assert b["k"]["iqr"] == 0.0


def test_kept_plus_flagged_is_all(spark):
    df = _outlier_frame(spark)
    kept = outliers.drop_outliers(df).count()
    flagged = outliers.outlier_rows(df).count()
    assert kept + flagged == df.count()
    share = {r["feature"]: r for r in outliers.outlier_share(df).collect()}
    assert share["*"]["flagged"] == flagged and share["*"]["rows"] == df.count()


def test_no_numeric_column(spark):
    df = spark.createDataFrame([("a",), ("b",)], "s string")
    assert outliers.outlier_flags(df).where("is_outlier").count() == 0
    assert outliers.drop_outliers(df).count() == 2


def test_existing_flag_is_recomputed(spark):
    df = _outlier_frame(spark).withColumn("is_outlier", F.lit(True))
    out = outliers.with_outlier_flag(df)
    assert out.columns.count("is_outlier") == 1
    assert out.where("is_outlier").count() < df.count()


def test_duplicates_with_nulls_and_nan(spark):
    rows = [(1, None, float("nan")), (1, None, float("nan")), (1, "a", 1.0), (2, "a", 1.0), (2, "a", 1.0),
            (2, "a", 1.0), (2, "A", 1.0)]
    df = spark.createDataFrame(rows, "x int, s string, d double")
    c = quality.duplicate_count(df).collect()[0]
    assert (c["rows"], c["distinct_rows"], c["duplicates"]) == (7, 4, 3)
    deduped = quality.drop_duplicates(df)
    assert deduped.count() == 4
    assert quality.duplicate_count(deduped).collect()[0]["duplicates"] == 0
    rep = quality.duplicate_report(df).collect()
    assert sorted(r["copies"] for r in rep) == [2, 3]
    assert sum(r["copies"] - 1 for r in rep) == c["duplicates"]
    sub = quality.duplicate_count(df, ["s"]).collect()[0]
    assert sub["distinct_keys"] == 3


def test_flag_column_ignored_in_duplicate_count(spark):
    df = spark.createDataFrame([(1, True), (1, False)], "x int, is_outlier boolean")
    assert quality.duplicate_count(df).collect()[0]["duplicates"] == 1
    assert quality.drop_duplicates(df).count() == 2
