import math

from pyspark.sql import types as T

from tableprep.operators import profile

SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("d", T.DoubleType()),
    T.StructField("s", T.StringType()), T.StructField("b", T.BooleanType()),
    T.StructField("empty", T.DoubleType()),
])
ROWS = [
    (1, 1.5, " 3 ", True, None),
    (2, float("nan"), "x", False, None),
    (None, 2.5, "1e1", None, None),
    (2, -0.5, None, True, None),
    (1, 1.5, " 3 ", True, None),
]


def _by_feature(df):
    return {r["feature"]: r for r in df.collect()}


def test_shape_and_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert profile.table_shape(df).collect()[0].asDict() == {"samples": 5, "attributes": 5}
    nulls = _by_feature(profile.null_counts(df))
    assert nulls["i"]["nulls"] == 1 and nulls["d"]["nulls"] == 0 and nulls["empty"]["nulls"] == 5
    missing = _by_feature(profile.missing_report(df))
    assert missing["i"]["missing"] == "20.0000" and missing["empty"]["missing"] == "100.0000"


def test_missing_rounds_half_up(spark):
    # 1 null in 8 rows is 12.5 %, exactly; 1 in 80000 is 0.00125 %, a tie at 4 decimals
    rows = [(None,)] + [(1,)] * 79999
    df = spark.createDataFrame(rows, "v int")
    assert profile.missing_report(df).collect()[0]["missing"] == "0.0013"
    df8 = spark.createDataFrame([(None,)] + [(1,)] * 7, "v int")
    assert profile.missing_report(df8).collect()[0]["missing"] == "12.5000"


def test_empty_table_gives_null_missing(spark):
    df = spark.createDataFrame([], "v int, s string")
    got = _by_feature(profile.missing_report(df))
    assert got["v"]["missing"] is None
    prof = _by_feature(profile.profile(df))
    assert prof["v"]["count"] == 0 and prof["v"]["median"] is None


def test_unique_counts_null_and_nan_once(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    u = _by_feature(profile.unique_counts(df))
    assert u["i"]["unique"] == 3          # 1, 2, null
    assert u["d"]["unique"] == 4          # 1.5, NaN, 2.5, -0.5
    assert u["s"]["unique"] == 4          # ' 3 ', 'x', '1e1', null
    assert u["empty"]["unique"] == 1      # only null


def test_categorical_threshold(spark):
    few = spark.createDataFrame([(f"v{i}",) for i in range(498)] + [(None,)], "c string")
    many = spark.createDataFrame([(f"v{i}",) for i in range(499)] + [(None,)], "c string")
    assert profile.column_types(few).collect()[0]["type"] == "categorial"      # 499 values with null
    assert profile.column_types(many).collect()[0]["type"] == "string"         # 500 with null
    assert profile.column_types(many, "approx").collect()[0]["type"] == "string"
    assert profile.column_types(few, "approx").collect()[0]["type"] == "categorial"


def test_summary_strings_reads_numbers_after_trim(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = _by_feature(profile.summary_strings(df))["s"]
    assert got["count"] == 4
    assert math.isclose(got["mean"], (3 + 3 + 10) / 3)
    assert got["min"] == " 3 " and got["max"] == "x"


def test_summary_numeric_nan_propagates(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = _by_feature(profile.summary_numeric(df))
    assert math.isnan(got["d"]["mean"]) and math.isnan(got["d"]["max"])
    assert got["d"]["min"] == -0.5
    assert got["i"]["count"] == 4 and math.isclose(got["i"]["mean"], 1.5)
    assert got["empty"]["stddev"] is None


def test_profile_fields(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    p = _by_feature(profile.profile(df))
    assert p["b"]["type"] == "boolean" and p["b"]["min"] == "false" and p["b"]["max"] == "true"
    assert p["b"]["mean"] is None and p["b"]["median"] is None
    assert p["s"]["type"] == "categorial" and p["s"]["median"] is None
    assert p["i"]["median"] == 1.0       # values 1, 1, 2, 2: lower median
    assert p["d"]["median"] == 1.5       # NaN left out: -0.5, 1.5, 1.5, 2.5
    assert p["i"]["usage"] == ""
    kept = _by_feature(profile.profile(df, types={"s": "string"}, unique_adjust=-1))
    assert kept["s"]["type"] == "string" and kept["s"]["unique"] == 3


def test_summary_stats_covers_numbers_and_text(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = _by_feature(profile.summary_stats(df))
    assert set(got) == {"i", "d", "s", "empty"}
    assert got["i"]["min"] == "1.0" and got["s"]["max"] == "x"
