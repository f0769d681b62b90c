"""What changed between two versions of a table, as rows with their copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import q
from tableprep.session import cut_lineage

CHANGE, COPIES = "change", "copies"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row for each distinct row that ``old`` and ``new`` hold unequally often.

    ``change`` is ``removed`` or ``added`` and ``copies`` the difference; the other
    columns are those of both tables.  If a value of ``key`` has exactly one removed
    and one added row with equal copies, they are ``before`` and ``after``.  Nulls
    are equal to each other, and so are NaNs.  ``old`` without the removed and
    before rows, with the added and after ones, is ``new``.

    Copies are combined before rows are shuffled, and rows that occur equally often
    are gone before keys are compared.
    """
    columns = old.columns
    if set(columns) != set(new.columns) or {CHANGE, COPIES} & set(columns):
        raise ValueError(f"both tables need the same columns, none named {CHANGE!r} or {COPIES!r}")
    counted = old.withColumn(COPIES, F.lit(-1)).unionByName(new.withColumn(COPIES, F.lit(1)))
    differing = cut_lineage(counted.groupBy(*map(q, columns)).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0),
                            "differing-rows")
    changed = (differing.groupBy(q(key).alias("_key"))
               .agg(F.count("*").alias("rows"), F.sum(COPIES).alias("balance"), F.count_if(F.col(COPIES) > 0).alias("added"))
               .where("rows = 2 and added = 1 and balance = 0").select("_key", F.lit(True).alias("_pair")))
    pairs = cut_lineage(changed, "changed-keys")
    up = F.col(COPIES) > 0
    change = F.when(F.col("_pair"), F.when(up, "after").otherwise("before")).when(up, "added").otherwise("removed")
    return differing.join(pairs, q(key).eqNullSafe(F.col("_key")), "left").select(
        change.alias(CHANGE), F.abs(COPIES).cast("bigint").alias(COPIES), *map(q, columns))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version, from the old one and what :func:`table_changes` returned."""
    gone = F.col(CHANGE).isin("removed", "before")
    signed = changes.withColumn(COPIES, F.when(gone, -F.col(COPIES)).otherwise(F.col(COPIES))).drop(CHANGE)
    counted = old.withColumn(COPIES, F.lit(1).cast("bigint")).unionByName(signed)
    rows = counted.groupBy(*map(q, old.columns)).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) > 0)
    return rows.withColumn(COPIES, F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop(COPIES)
