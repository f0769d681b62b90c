"""Near-duplicates by 64-bit fingerprints that differ in a few bits.

Fingerprints meet at anchors.  The 64 bits are halved; if two fingerprints
differ in at most ``t`` bits, one half differs in at most ``t // 2``.  The
anchors of a half are the words of a perfect covering code: the Hamming code
of length 31 beside one free bit, which has an anchor within one bit of every
32-bit value.  The value midway between two near halves has such an anchor, so
both halves lie within the covering radius plus half their distance of it.
Every fingerprint is therefore sent to all anchors within that radius (about
33 in all for ``t = 4``), near pairs always share one, and fingerprints are
compared in full only where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.components import connected_components
from tableprep.session import cut_lineage

SEED = 42
CHUNK = 8192


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    body = memoryview(b" ".join(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts, islice(ends, min(shingle_words, len(words)) - 1, None))
    counts, n = np.zeros(64, np.int64), 0
    while some := [hashed(body[a:b - 1], SEED) for a, b in islice(spans, 65_536)]:
        bits = np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """A bit is 1 if it is set in over half the hashes of the text's word
    shingles, repeats included; a text of fewer words is one shingle."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def anchors(value: Column, max_bits: int) -> Column:
    """All anchors of a fingerprint as an array of longs."""
    radius = 1 + -(-(max_bits // 2) // 2)
    flips: list[list[int]] = [[] for _ in range(32)]
    for weight in range(radius + 1):
        for places in combinations(range(32), weight):
            syndrome = 0
            for place in places:
                syndrome ^= (place + 1) % 32  # place 31 is the free bit, which no check covers
            flips[syndrome].append(sum(1 << p for p in places))
    by_syndrome = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in some]) for some in flips])
    covered = [sum(1 << p for p in range(31) if (p + 1) >> k & 1) for k in range(5)]

    def of_half(half: int) -> Column:
        part = F.shiftright(value, 32 * half).bitwiseAND(0xFFFFFFFF)
        syndrome = sum(((F.bit_count(part.bitwiseAND(covered[k])) % 2) * (1 << k) for k in range(5)), F.lit(1))
        return F.transform(F.element_at(by_syndrome, syndrome.cast("int")),
                           lambda flip: part.bitwiseXOR(flip) + F.lit(half << 32))

    return F.concat(of_half(0), of_half(1))


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect exactly
    those which are connected by steps of at most ``max_bits`` bits.

    ``prints`` has the distinct values in ``fingerprint``.  An anchor emits a
    spanning forest of its fingerprints, not all pairs.  An anchor with more
    than ``CHUNK`` of them is split into chunks, and each pair of chunks is
    compared in a group of its own, so no group outgrows two chunks.
    """
    placed = prints.select("fingerprint", F.explode(anchors(F.col("fingerprint"), max_bits)).alias("anchor"))
    shared = cut_lineage(placed.groupBy("anchor").count().where("count > 1"), "shared-anchors")
    chunks = F.ceil(F.col("count") / CHUNK).cast("int")
    chunk = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    others = F.transform(F.sequence(F.lit(0), chunks - 1),
                         lambda other: F.struct(F.least(chunk, other).alias("i"), F.greatest(chunk, other).alias("j")))
    groups = (placed.join(shared, "anchor").withColumn("pair", F.explode(others))
              .select("anchor", "pair.i", "pair.j", "fingerprint"))
    keys = ["anchor", "i", "j"]

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = rows if rest is None else np.concatenate([rest, rows])
            cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            if len(cuts):
                yield _links(rows[:cuts[-1], 3], cuts, max_bits)
                rows = rows[cuts[-1]:]
            rest = rows
        if rest is not None:
            yield _links(rest[:, 3], np.array([len(rest)]), max_bits)

    return (groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(forests, "a bigint, b bigint")
            .distinct())


def _links(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Spanning forests of consecutive groups that stop at ``ends``."""
    links, start = [], 0
    for end in ends:
        waiting = prints[start:end]
        start = end
        while len(waiting) > 1:
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                near = np.bitwise_count((waiting ^ at).view(np.uint64)) <= max_bits
                if near.any():
                    found = waiting[near]
                    links.append(np.stack([np.full(len(found), at), found], axis=1))
                    reached.extend(found)
                    waiting = waiting[~near]
    table = np.concatenate(links) if links else np.empty((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Texts without words (null, empty,
    blank) have fingerprint 0 and are linked like any other.  Equal texts and
    repeated keys share a component.  Rows with a null key get their
    component's smallest key, null if it has none.
    """
    return _grouped(docs, key, text, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest key
    (null last); of repeated rows one stays."""
    identity, other = ["__key", "__hash"], ["__other_key", "__other_hash"]
    same = F.col("__key").eqNullSafe(F.col("__other_key")) & (F.col("__hash") == F.col("__other_hash"))
    rows = cut_lineage(_grouped(docs, key, text, shingle_words, max_bits)
                       .groupBy("component", F.col("doc_id").alias("__key"), F.col("text_hash").alias("__hash")).count(),
                       "grouped-documents")
    first = F.struct(F.col("__key").isNull().alias("no_key"), "__key", "__hash")
    firsts = cut_lineage(rows.groupBy("component").agg(F.min(first).alias("first"))
                         .select("first.__key", "first.__hash").toDF(*other), "first-documents")
    gone = cut_lineage(rows.join(firsts, same, "left_anti").select(*identity).toDF(*other), "near-duplicates")
    repeated = cut_lineage(rows.where("count > 1").join(firsts, same, "left_semi").select(*identity).toDF(*other),
                           "repeated-rows")
    kept = docs.withColumns({"__key": F.col(key), "__hash": _text_hash(text)}).join(gone, same, "left_anti")
    if repeated.take(1):
        kept = kept.join(repeated, same, "left_anti").unionByName(
            kept.join(repeated, same, "left_semi").dropDuplicates(identity))
    return kept.drop(*identity)


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Every row with its fingerprint and component (named by a fingerprint,
    and by the smallest key)."""
    marked = cut_lineage(docs.select(F.col(key).alias("doc_id"), _text_hash(text).alias("text_hash"),
                                     fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    parts = connected_components(near_links(prints.select("fingerprint"), max_bits))
    joined = prints.join(parts, prints.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    # written before they are joined, so that a join can split a large component
    named = cut_lineage(joined.groupBy("component").agg(F.min("least").alias("component_id")), "named-components")
    return marked.join(joined.join(named, "component").drop("least"), "fingerprint")


def hex_digits(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
