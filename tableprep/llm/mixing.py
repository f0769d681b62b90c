"""Mixing documents to target weights over a tree of groups.

Groups form a tree, such as domain, language, source.  A token budget starts
at the root and is split among siblings by their weights.  A group can't take
more than it has (its tokens times the allowed epochs); what it leaves goes to
its siblings first, and only what a whole branch can't use returns to the
branches beside it.  Every leaf then gives the first documents of its seeded
order until its share is reached, beginning a newly shuffled epoch whenever
all its documents have been used.

Only DataFrame expressions run here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import q
from tableprep.session import cut_lineage

BITS = 14


def words(text: Column) -> Column:
    """Words of a text as a measure of its tokens."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def split_budget(leaves: DataFrame, levels: Sequence[str], weights: Sequence[dict[str, float]],
                 budget: float) -> DataFrame:
    """``leaves`` with ``share``, the tokens each is to give.

    ``leaves`` has the columns ``levels`` and ``room``, the most a leaf can
    give.  ``weights`` has a dictionary for each level; values that it doesn't
    name weigh 1, and a weight of 0 shuts a group out.
    """
    # a leaf that is shut out on any level leaves no room further up either
    usable = leaves
    for level, known in zip(levels, weights):
        shut = F.col(level).isin([value for value, weight in known.items() if weight == 0])
        usable = usable.withColumn("room", F.when(shut, 0.0).otherwise(F.col("room")))
    told = None
    for depth, (level, known) in enumerate(zip(levels, weights)):
        above = list(levels[:depth])
        weight = F.lit(1.0)
        for value, w in known.items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = usable.groupBy(*above, level).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        nodes = nodes.join(told, above) if above else nodes.withColumn("share", F.lit(float(budget)))
        # the fullest-first order of siblings: those that run out first come first
        by_need = Window.partitionBy(*above).orderBy(F.col("room") / F.greatest("weight", F.lit(1e-300)), level)
        earlier = F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1))
        later = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        rate = (F.col("share") - F.coalesce(earlier, F.lit(0.0))) / later
        nodes = nodes.withColumn("rate", F.when(F.col("weight") > 0, F.greatest(rate, F.lit(0.0))).otherwise(0.0))
        short = F.col("room") <= F.col("rate") * F.col("weight")
        level_rate = F.max(F.when(~short, F.col("rate"))).over(Window.partitionBy(*above))
        told = nodes.select(*above, level, F.when(short, F.col("room"))
                            .otherwise(level_rate * F.col("weight")).alias("share"))
    return leaves.join(told, list(levels))


def mix(docs: DataFrame, levels: dict[str, Column], weights: Sequence[dict[str, float]], budget_share: float,
        max_epochs: int = 1, tokens: Column | None = None, key: str = "doc_id", text: str = "text",
        seed: int = 0, epoch: str = "epoch") -> DataFrame:
    """The chosen documents with a column ``epoch`` (0, 1, ...): one row for each
    use.  A column of ``docs`` that has this name is replaced; choose another to
    keep it.

    ``levels`` names the tree's levels and says how a document finds its
    place.  ``budget_share`` is the budget as a share of all tokens.  A leaf
    stops with the document that reaches its share.  Null values of a level
    form a group of their own, named by an empty text.  Rows with the same key
    and text are taken together; documents without tokens follow their place
    in the order.  An empty table stays empty.
    """
    names = [f"__{n}" for n in levels]
    placed = {name: F.coalesce(column.cast("string"), F.lit("")) for name, column in zip(names, levels.values())}
    placed["__id"] = F.xxhash64(key, text)
    count = words(F.col(text)) if tokens is None else F.coalesce(tokens.cast("bigint"), F.lit(0))
    slim = cut_lineage(docs.select(*[c.alias(n) for n, c in placed.items()], count.alias("tokens")), "mixing-rows")
    leaves = slim.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens")) \
        .withColumn("room", F.col("tokens") * max_epochs)
    total = slim.agg(F.sum("tokens")).first()[0] or 0
    shares = split_budget(leaves, names, weights, total * budget_share)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + 1e-12)).otherwise(0).cast("int")
    shares = cut_lineage(shares.withColumn("full", full)
                         .withColumn("rest", F.greatest(F.col("share") - F.col("full") * F.col("tokens"), F.lit(0.0)))
                         .select(*names, "full", "rest"), "leaf-shares")
    order = F.xxhash64(F.lit(seed).cast("bigint"), F.col("full"), F.col("__id"))
    last = cut_lineage(_last_places(slim.join(shares, names).withColumn("order", order), names), "leaf-ends")
    ends = cut_lineage(shares.join(last, names, "left").select(*names, "full", "last"), "leaf-ends")
    used = F.col("full") + F.when(order <= F.col("last"), 1).otherwise(0)
    columns = [q(c) for c in docs.columns if c.lower() != epoch.lower()]
    return (docs.withColumns(placed).join(ends, names).withColumn("__used", used).where("__used > 0")
            .select(*columns, F.explode(F.sequence(F.lit(0), F.col("__used") - 1)).alias(epoch)))


def _last_places(rows: DataFrame, names: list[str]) -> DataFrame:
    """The last place in each leaf's order that its remaining share reaches.

    Orders are hashes, so their first ``BITS`` bits cut a leaf into even
    slices.  Running totals over slices find the one where the share ends;
    only that slice is then gone through row by row.
    """
    rows = rows.where("rest > 0").withColumn("slice", F.shiftright("order", 64 - BITS))
    by_slice = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*names, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("upto"))
              .withColumn("before", F.coalesce(F.sum("n").over(by_slice), F.lit(0))).where("before < upto")
              .groupBy(*names).agg(F.max(F.struct("slice", "before")).alias("s"))
              .select(*names, "s.slice", "s.before"))
    by_order = Window.partitionBy(*names).orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(slices, [*names, "slice"])
            .withColumn("passed", F.col("before") + F.coalesce(F.sum("tokens").over(by_order), F.lit(0)))
            .where("passed < rest").groupBy(*names).agg(F.max("order").alias("last")))
