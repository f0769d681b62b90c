"""Finding benchmark items inside documents despite small edits.

An item of ``m`` characters may differ from the passage by ``k = rate * m``
edits.  Cut into ``k + 1`` pieces, at least one piece must then stand in the
document unchanged.  One automaton finds the exact places of all pieces in a
single pass over a text; around each hit, Myers' bit-parallel edit distance
decides whether the whole item is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000
MATCHES = "array<struct<item_id:bigint,distance:int>>"


def plain(text: str | None) -> str:
    """Lower case, with one blank for every run of other than letters and digits,
    and one at either end, so that items match whole words."""
    words = re.findall(r"[^\W_]+", text.lower()) if text else []
    return f" {' '.join(words)} " if words else ""


def edit_distance_within(pattern: str, text: str) -> int:
    """The smallest edit distance between ``pattern`` and any part of ``text``
    (Myers' algorithm: one machine word, here an integer, holds a column)."""
    m = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    rises, falls, now, best = full, 0, m, m
    for c in text:
        equal = masks.get(c, 0)
        across = ((((equal & rises) + rises) ^ rises) | equal | falls) & full
        up, down = falls | (full & ~(across | rises)), rises & across
        if up & top:
            now += 1
        elif down & top:
            now -= 1
            best = min(best, now)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(across | up)), up & across
    return best


class Finder:
    """All items of one block, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = [(item_id, body, int(rate * (len(body) - 2))) for item_id, text in items if (body := plain(text))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for at, (_, body, budget) in enumerate(self.items):
            cuts = [len(body) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(body[start:end], []).append((at, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def __call__(self, text: str | None) -> list[tuple[int, int]]:
        body = plain(text)
        if not body or not len(self.automaton):
            return []
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self.automaton.iter(body):
            for at, offset in places:
                starts.setdefault(at, set()).add(end + 1 - length - offset)
        found = []
        for at, places in starts.items():
            item_id, item, budget = self.items[at]
            best = min(edit_distance_within(item, body[max(0, low - budget):high + len(item) + budget])
                       for low, high in _runs(sorted(places), len(item)))
            if best <= budget:
                found.append((item_id, best))
        return sorted(found)


def _runs(places: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Nearby starting places taken together, so that they are verified once."""
    low = high = places[0]
    for place in places[1:]:
        if place - high > length:
            yield low, high
            low = place
        high = place
    yield low, high


def matches(text: Column, benchmark: DataFrame, rate: float = 0.05, item_id: str = "item_id",
            item_text: str = "text") -> Column:
    """The benchmark items that ``text`` contains, with their edit distance.

    The benchmark is the query set: it is read in blocks of ``BLOCK_CHARS``
    characters, and every text meets every block.  Texts are compared in lower
    case and without punctuation, and an item starts and ends with a word.  Null and empty texts hold no item; null and
    empty items are in no text; repeated items are each reported.
    """
    spark = benchmark.sparkSession
    found = []
    for block in _blocks(benchmark.select(F.col(item_id).cast("bigint"), item_text).toLocalIterator()):
        shared = spark.sparkContext.broadcast(block)

        found.append(F.pandas_udf(_search(shared, rate), MATCHES)(text))
    return F.concat(*found) if found else F.array().cast(MATCHES)


def _search(shared, rate: float):
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = Finder(shared.value, rate)
        for some in texts:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in find(t)] for t in some], dtype=object)

    return search


def _blocks(rows: Iterator) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in rows:
        if text:
            block.append((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.05, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``(doc_id, item_id, distance)`` for every item found in a document."""
    found = docs.select(F.col(key).alias("doc_id"), F.explode(matches(F.col(text), benchmark, rate)).alias("m"))
    return found.select("doc_id", "m.item_id", "m.distance")


def without_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.05, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    return docs.where(F.size(matches(F.col(text), benchmark, rate)) == 0)
