"""Moved values and joint outliers, against plain Python on made-up rows."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from tableprep.operators import joint_outliers as joint
from tableprep.operators.joint_outliers import joint_outliers
from tableprep.operators.value_drift import value_distances


def _distance(now, before):
    if not now or not before:
        return None
    return max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in now + before)


def test_distances_equal_trying_all_numbers(spark):
    rnd = random.Random(3)
    columns = {c: [[rnd.choice([-1.5, 0.0, 2.0, float("inf"), rnd.random()]) for _ in range(n)] for n in sizes]
               for c, sizes in enumerate([(30, 50), (1, 1), (0, 4), (200, 3)])}
    columns[4] = [[1.0, 2.0], [1.0, 1.0, 2.0, 2.0]]
    rows = [(c, x, int(side == 0), int(side == 1)) for c, sides in columns.items() for side, xs in enumerate(sides) for x in xs]
    found = value_distances(spark.createDataFrame(rows, "c int, x double, now int, before int"), ["c"]).collect()
    assert {r["c"]: (r["values_now"], r["values_before"]) for r in found} == {c: (len(a), len(b)) for c, (a, b) in columns.items()}
    for r in found:
        assert r["distance"] == (None if r["c"] == 2 else pytest.approx(_distance(*columns[r["c"]]), abs=1e-12))


def _scores(rows):
    """Distances over the median one, from the inner half of all rows."""
    kept = np.ones(len(rows), bool)
    while True:
        away = rows - rows[kept].mean(axis=0)
        squared = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(rows[kept].T)), away)
        middle = np.sort(squared)[(len(rows) - 1) // 2]
        if ((squared <= middle) == kept).all():
            return np.sqrt(squared / middle)
        kept = squared <= middle


@pytest.mark.parametrize("unit,one_task", [(1.0, 10), (1e6, 1000)])
def test_joint_outliers_equal_one_array(spark, monkeypatch, unit, one_task):
    monkeypatch.setattr("tableprep.operators.joint_outliers.ONE_TASK", one_task)
    rnd = np.random.default_rng(5)
    rows = rnd.multivariate_normal([0, 5, 2], [[1, .95, 0], [.95, 1, 0], [0, 0, 1]], 400)
    rows[:3] = [[1.5, 3.5, 2], [-1.5, 6.5, 2], [40, 45, 2]]  # two odd in combination, one far outside
    rows[3] = rows[0]
    scores, low, high = _scores(rows), *np.quantile(rows, [.25, .75], axis=0, method="inverted_cdf")
    inside = ((rows >= low - 1.5 * (high - low)) & (rows <= high + 1.5 * (high - low))).all(axis=1)
    want = {i: s for i, s in enumerate(scores) if s > 2.5 and inside[i]}
    assert {0, 1, 3} <= want.keys() and 2 not in want
    table = [(i, float(a), float(b) * unit, float(c)) for i, (a, b, c) in enumerate(rows)] + [(900, None, 5.0, 2.0), (901, float("nan"), 5.0, 2.0)]
    found = joint_outliers(spark.createDataFrame(table, "id int, `a.b` double, b double, c double"), ["a.b", "b", "c"])
    assert found.columns == ["id", "a.b", "b", "c", "score"]
    got = Counter({r["id"]: r["score"] for r in found.collect()})
    assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i], rel=1e-6) for i in want)


def test_joint_outliers_of_flat_and_empty_tables(spark):
    assert joint_outliers(spark.createDataFrame([], "a double, b double"), ["a", "b"]).count() == 0
    assert joint_outliers(spark.createDataFrame([(1.0, 2.0)] * 5, "a double, b double"), ["a", "b"]).count() == 0


def test_median_distance_and_spread_come_from_blocks_of_rows(spark, monkeypatch):
    monkeypatch.setattr(joint, "ONE_TASK", 3)
    # half of the rows are copies, so the median's bits are gone through to the last
    rows = [(float(i * i % 97), 1e9 + 0.1) for i in range(40)] + [(50.0, 1e9 + 0.1)] * 41
    numbers = spark.createDataFrame(rows, "a double, b double").repartition(3)
    blocks = numbers.selectExpr("a", "b", "xxhash64(a, b)").mapInArrow(joint._packed, "numbers binary, marks binary")
    (count, _), centre, spread = joint._shape(blocks, 2, [], 0.0)
    values = np.array(rows)
    assert count == 81 and centre == pytest.approx(values.mean(axis=0))
    # a column without spread has exactly none
    assert spread[0, 0] == pytest.approx(np.var(values[:, 0], ddof=1)) and not spread[1].any()
    middle = joint._median_distance(blocks, [[(10.0, 1.0), (0.0, 0.0)]], count)
    assert middle == np.sort((values[:, 0] - 10) ** 2)[40]
