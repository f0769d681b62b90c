"""Rows that are odd only in combination: each value is usual, together they are not.

A row's distance from the centre is measured in the spread and correlation of the
table's inner half, which far-off rows cannot distort.  That half is found by steps:
centre and spread of the rows kept so far give every row a distance, and the nearer
half is kept next.  The numbers are written once as blocks of many rows, which steps go
through as arrays.  Each task gives one small matrix for the spread, and counts of
distances for their median; no row is shuffled.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import OUTLIER_FLAG, q
from tableprep.operators.outliers import apply_fences, fences
from tableprep.session import cut_lineage

# Directions with less than this share of a column's spread count as flat.
FLAT = 1e-10
# Most rows whose median is taken in one task.
ONE_TASK = 20_000
# Bits of a distance by which rows are counted at once.
DIGIT = 16

# Python workers get these functions by value, so that they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def joint_outliers(df: DataFrame, cols: list[str], cutoff: float = 2.5) -> DataFrame:
    """Rows of ``df`` inside all fences whose ``score`` is above ``cutoff``.

    ``score`` is the row's distance over the median distance; changing a column's
    unit changes no score.  Rows need a finite number in each of ``cols``, others
    are left out.  Repeated rows count each time.  Columns without any spread, or
    that follow from others, add nothing to a distance.
    """
    values = [f"_v{i}" for i in range(len(cols))]
    finite = F.lit(True)
    for c in cols:
        finite = finite & (F.abs(q(c).cast("double")) < float("inf"))
    complete = cut_lineage(df.where(finite).select("*", *[q(c).cast("double").alias(v) for c, v in zip(cols, values)]),
                           "complete-rows")
    numbers = cut_lineage(complete.select(*values, F.xxhash64(*values)).mapInArrow(_packed, "numbers binary, marks binary"), "number-blocks")
    rows, axes, middle, seen = complete.count(), [], 0.0, set()
    while True:
        mark, centre, spread = _shape(numbers, len(values), axes, middle)
        if mark in seen:
            break
        seen.add(mark)
        axes = _axes(centre, spread)
        middle = _median_distance(numbers, axes, rows)
    usual = apply_fences(complete, fences(df, cols)).where(~F.col(OUTLIER_FLAG))
    distance = _squared_distance([F.col(v) for v in values], axes, F.lit(0.0))
    score = F.sqrt(F.try_divide(distance, F.lit(middle)))
    return usual.withColumn("score", score).where(F.col("score") > cutoff).select(*[q(c) for c in df.columns if c != OUTLIER_FLAG], "score")


def _shape(blocks: DataFrame, size: int, axes: list, middle: float) -> tuple[tuple, np.ndarray, np.ndarray]:
    """What tells the rows up to a squared distance of ``middle`` from others, their
    means and their sample covariances, of ``size`` columns."""
    def shapes(batches):
        found = []
        for values, marks in _unpacked(batches):
            near = _squared_distance(values, axes, np.zeros(len(marks))) <= middle
            if near.any():
                kept = values[:, near]
                # differences from a row of their own keep columns without spread exact
                means = kept[:, 0] + (kept - kept[:, :1]).mean(axis=1)
                apart = kept - means[:, None]
                found = [reduce(_together, [*found, (int(near.sum()), int(marks[near].sum()) % (1 << 62), means, apart @ apart.T)])]
        for count, mark, means, products in found:
            yield pa.RecordBatch.from_pydict({"rows": [count], "mark": [mark], "means": [means.tolist()], "products": [products.ravel().tolist()]})

    parts = blocks.mapInArrow(shapes, "rows bigint, mark bigint, means array<double>, products array<double>").collect()
    nothing = (0, 0, np.zeros(size), np.zeros((size, size)))
    count, mark, means, products = reduce(_together, [
        (r["rows"], r["mark"], np.array(r["means"]), np.array(r["products"]).reshape(size, size)) for r in parts] or [nothing])
    return (count, mark), means, products / max(count - 1, 1)


def _together(one: tuple, other: tuple) -> tuple:
    """Count, hash, means and products of differences of two sets of rows as those of one."""
    count, away = one[0] + other[0], other[2] - one[2]
    return (count, (one[1] + other[1]) % (1 << 62), one[2] + away * (other[0] / count),
            one[3] + other[3] + np.outer(away, away) * (one[0] * other[0] / count))


def _axes(centre: np.ndarray, spread: np.ndarray) -> list[list[tuple[float, float]]]:
    """The axes of the correlation matrix: for each, every column's middle and weight."""
    unit = np.sqrt(np.diag(spread))
    unit[unit == 0] = 1.0
    sizes, axes = np.linalg.eigh(spread / np.outer(unit, unit))
    return [list(zip(centre.tolist(), (axis / unit / np.sqrt(size)).tolist())) for size, axis in zip(sizes, axes.T) if size > FLAT]


def _squared_distance(values, axes: list, distance):
    """``distance`` and the squares along the axes, for columns and for arrays alike."""
    for axis in axes:
        along = 0.0
        for value, (middle, weight) in zip(values, axis):
            along = along + (value - middle) * weight
        distance = distance + along * along
    return distance


def _packed(batches):
    """Each batch as one row: all numbers, column by column, and the hashes of its rows."""
    for batch in batches:
        *values, marks = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        if len(marks):
            yield pa.RecordBatch.from_pydict({"numbers": [b"".join(v.tobytes() for v in values)], "marks": [marks.tobytes()]})


def _unpacked(batches):
    for batch in batches:
        for numbers, marks in zip(*batch.columns):
            marks = np.frombuffer(marks.as_buffer(), np.int64)
            yield np.frombuffer(numbers.as_buffer(), np.float64).reshape(-1, len(marks)), marks


def _distances(batches, axes: list):
    for values, marks in _unpacked(batches):
        yield _squared_distance(values, axes, np.zeros(len(marks)))


def _median_distance(blocks: DataFrame, axes: list, count: int) -> float:
    """The exact lower median of the squared distances.

    Bits of such numbers, read as whole numbers, have the same order.  While many rows
    are left, they are counted by their next bits, and those with the median's stay.
    """
    rank, left, known, low = (count + 1) // 2, count, 0, 64
    while left > ONE_TASK and low:
        low -= DIGIT
        counts = blocks.mapInArrow(_digit_counts(axes, known, low), "digit int, copies bigint").groupBy("digit").agg(
            F.sum("copies").alias("copies")).orderBy("digit").collect()
        upto = np.cumsum([r["copies"] for r in counts])
        at = int(np.searchsorted(upto, rank))
        left = counts[at]["copies"]
        rank, known = rank - int(upto[at]) + left, (known << DIGIT) + counts[at]["digit"]

    def distances(batches):
        for found in _distances(batches, axes):
            yield pa.RecordBatch.from_pydict({"d": found[_begins_with(found, known, low)]})

    share = (rank - 0.5) / max(left, 1)
    return blocks.mapInArrow(distances, "d double").agg(F.expr(f"percentile_disc({max(share, 0.0)!r}D) within group (order by d)")).first()[0] or 0.0


def _begins_with(distances: np.ndarray, known: int, low: int) -> np.ndarray:
    """Which distances have the bits ``known`` above the lowest ``low`` ones."""
    return distances.view(np.int64) >> low == known if low < 64 else np.full(len(distances), True)


def _digit_counts(axes: list, known: int, low: int):
    def counts(batches):
        total = np.zeros(1 << DIGIT, np.int64)
        for distances in _distances(batches, axes):
            bits = distances[_begins_with(distances, known, low + DIGIT)].view(np.int64) >> low
            total += np.bincount(bits & ((1 << DIGIT) - 1), minlength=1 << DIGIT)
        digits = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"digit": digits.astype(np.int32), "copies": total[digits]})
    return counts
