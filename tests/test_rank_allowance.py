"""Sketch-based quantiles land within their rank allowance on real columns."""

import bisect
import math
import os

import duckdb

from tableprep.plans import working_table as wt
from tableprep.plans.working_table_sql import NUMERIC


def _within(vals, v, p, tol):
    n = len(vals)
    lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
    target = math.ceil(p * n)
    return lo <= hi and lo - tol * n <= target <= hi + tol * n


def test_medians_and_quartiles_within_allowance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    prof = {r["feature"]: r["median"] for r in wt.profile_table(spark, d).collect()}
    med = {r["feature"]: r["median_est"] for r in wt.median_approx(spark, d).collect()}
    quart = {r["feature"]: (r["q1_est"], r["q3_est"]) for r in wt.quartiles_approx(spark, d).collect()}
    for c in NUMERIC:
        rows = con.execute(f"select {c}::double from '{d}/housing_blocks.parquet' where {c} is not null").fetchall()
        vals = sorted(v for (v,) in rows if not math.isnan(v))
        assert _within(vals, prof[c], 0.5, 0.001), c
        assert _within(vals, med[c], 0.5, 0.001), c
        assert _within(vals, quart[c][0], 0.25, 0.05) and _within(vals, quart[c][1], 0.75, 0.05), c
