"""Reproducible shuffling of rows into equally long shards.

Rows get global numbers in key order.  A keyed permutation of ``0 .. n-1``
then gives every row its place in the shuffled order, and place ``p`` lies in
shard ``p mod shards`` at slot ``p div shards``.  Both are computed from the
row number alone: no shuffled list is stored, and the same rows, seed and
number of shards always give the same shards.

Only DataFrame expressions run here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.session import cut_lineage

ROUNDS = 6


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` in a permutation of ``0 .. n-1``.

    A Feistel network over pairs ``(left, right)`` with ``left < a`` and
    ``right < b``, where ``a * b`` is the smallest near-square domain holding
    ``n``: rounds add a hash of one half to the other, modulo its size, which
    is always reversible.  Fewer than ``a`` values of the domain lie outside
    ``0 .. n-1``; a row that lands there walks on along its cycle until it is
    back inside.  A walk can visit each outside value once, so ``a`` steps
    always do for a small ``n``; for a large one a step stays outside with a
    chance below ``1 / a``, and 16 steps are taken.  A row that were still
    outside would raise an error, never get a wrong place.
    """
    a = max(math.isqrt(max(n - 1, 0)) + 1, 1)
    b = max(-(-n // a), 1)

    def round_of(pair: Column, i: Column) -> Column:
        left, right = pair["left"], pair["right"]
        even = i % 2 == 0
        mixed = F.xxhash64(F.lit(seed).cast("bigint"), i, F.when(even, right).otherwise(left))
        return F.struct(F.when(even, F.pmod(left + F.pmod(mixed, F.lit(a)), F.lit(a))).otherwise(left).alias("left"),
                        F.when(even, right).otherwise(F.pmod(right + F.pmod(mixed, F.lit(b)), F.lit(b)))
                        .alias("right"))

    def step(value: Column) -> Column:
        pair = F.struct(_divided(value, b).alias("left"), (value % b).alias("right"))
        rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(rounds, pair, round_of, lambda p: p["left"] * F.lit(b) + p["right"])

    steps = F.array(*[F.lit(i) for i in range(min(a, 16))])
    last = F.aggregate(steps, step(number.cast("bigint")),
                       lambda value, _: F.when(value < n, value).otherwise(step(value)))
    return F.when(last < n, last).otherwise(F.raise_error(F.lit("a row found no place")).cast("bigint"))


def _divided(value: Column, by: int) -> Column:
    """Whole division: exact, as the remainder is taken off first."""
    return ((value - value % by) / by).cast("bigint")


def numbered(rows: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``row_number``: 0, 1, 2, ... in the order of ``order_by``; and
    how many there are.

    Rows are range-partitioned and sorted once; the running totals of the
    partitions place them, so no task ever sees more than its own range.
    Rows equal in ``order_by`` follow a hash of their content, and exact
    copies their place in the input, so one very frequent key still spreads
    over many ranges.
    """
    content = [F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()
               and "variant" not in f.dataType.simpleString()]
    keyed = rows.select("*", F.xxhash64(*content).alias("__content"), F.monotonically_increasing_id().alias("__scan"))
    order = [*(F.col(f"`{c}`") for c in order_by), "__content", "__scan"]
    placed = cut_lineage(keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("__content", "__scan")
                         .withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    part, inside = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("__part")).count()
              .select("__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start")))
    # one row for each range partition, so the broadcast stays small
    return (placed.withColumn("__part", part).join(F.broadcast(starts), "__part")
            .withColumn("row_number", F.col("__start") + inside).drop("__part", "__start", "__at")), placed.count()


def shard_rows(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 .. shards-1) and ``slot``.

    Slots run from 0 without gaps, and the shards' row counts differ by one at
    most.  Null keys come first, repeated keys and repeated rows all keep a
    place of their own, an empty table stays empty.  Input columns named like
    a result column are replaced.
    """
    taken = {"row_number", "shard", "slot"}
    rows = rows.drop(*[c for c in rows.columns if c.lower() in taken])
    placed, n = numbered(rows, order_by)
    place = F.col("__place")
    return (placed.withColumn("__place", permuted(F.col("row_number"), n, seed))
            .withColumns({"shard": (place % shards).cast("int"), "slot": _divided(place, shards)}).drop("__place"))
