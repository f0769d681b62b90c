import math
import random

from pyspark.sql import functions as F

from tableprep.operators.quantiles import approx_quantiles, exact_quantiles, grouped_exact_quantiles


def _lower(values, p):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    return v[max(1, math.ceil(p * len(v) - 1e-9)) - 1]


def _data(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.choice([None, float("nan")]) if i % 97 == 0 else float(rnd.randint(-50, 50))
        b = rnd.gauss(0, 1) * (10 ** rnd.randint(0, 6))
        rows.append((a, b, 7.0))
    return rows


def test_exact_matches_sorting(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = (0.25, 0.5, 0.75)
    got = {(r["feature"], r["prob"]): r["value"] for r in exact_quantiles(df, ["a", "b", "c"], probs).collect()}
    for j, name in enumerate("abc"):
        for p in probs:
            assert got[(name, p)] == _lower([r[j] for r in rows], p)


def test_exact_with_heavy_tails_ties_and_infinities(spark):
    rows = _data(seed=11, n=5000) + [(math.inf, -math.inf, 7.0)] * 40
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = (0.25, 0.75)
    got = {(r["feature"], r["prob"]): r["value"]
           for r in exact_quantiles(df.repartition(9), ["a", "b", "c"], probs).collect()}
    for j, name in enumerate("abc"):
        for p in probs:
            assert got[(name, p)] == _lower([r[j] for r in rows], p)


def test_grouped_many_features(spark):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 40)}", float(rnd.randint(0, 20))) for _ in range(4000)]
    values = spark.createDataFrame(rows, "feature string, x double")
    got = grouped_exact_quantiles(values, (0.5,)).collect()
    by = {r["feature"]: r["value"] for r in got}
    for g in {f for f, _ in rows}:
        assert by[g] == _lower([x for f, x in rows if f == g], 0.5)


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    r = exact_quantiles(df, ["v"], (0.5,)).collect()[0]
    assert r["value"] is None and r["n"] == 0
    a = approx_quantiles(df, ["v"], (0.5,)).collect()[0]
    assert a["value"] is None


def test_approx_within_rank_error(spark):
    rows = [(float(i),) for i in range(20000)]
    df = spark.createDataFrame(rows, "v double").repartition(7)
    got = approx_quantiles(df, ["v"], (0.25, 0.75), accuracy=100).collect()
    for r in got:
        target = math.ceil(r["prob"] * 20000)
        assert abs((r["value"] + 1) - target) <= 0.05 * 20000


def test_exact_same_after_repartition(spark):
    rows = _data(seed=5)
    df = spark.createDataFrame(rows, "a double, b double, c double")
    one = exact_quantiles(df, ["b"], (0.5,)).collect()[0]["value"]
    other = exact_quantiles(df.repartition(9, F.col("a")), ["b"], (0.5,)).collect()[0]["value"]
    assert one == other
