"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty or holds pairs of a user's and an assistant's turn,
after a system turn or not.  Which edits are cheapest from a turn onwards depends
only on the role before it, so a vector of four costs sums up all that follows.
Vectors are computed backwards and kept only at checkpoints, about the square root
of the number of turns; a forward walk then recomputes one block after the other
and takes the first letter, in ASCII order, that keeps to the least cost.

A conversation of any length is dealt to many tasks as ranges of its turns.  What a
range costs from each role to each other is a table of sixteen numbers; chained,
these tables give the vectors at the borders of ranges, which are checkpoints too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.session import cut_lineage

BLANKS = " \t\n\v\f\r"
# The last role so far; what an inserted or changed turn says next; what may be kept.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INSERT, CHANGE, DELETE, UNFINISHED = 3, 3, 4, 3
# What is still to pay after the last turn.
END = (0, 2 * INSERT, INSERT, 0)
SOUND = ("su", "ua", "au")


class Turn(NamedTuple):
    """A turn as far as costs go; ``gone`` turns in a row must be deleted."""
    initial: str
    unfinished: bool
    gone: int


# ----- least costs and first letters --------------------------------------------------
def choices(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to go past a turn in ASCII order: letter, cost and role afterwards."""
    yield "D", DELETE * max(turn.gone, 1), state
    if not turn.gone:
        extra = UNFINISHED * turn.unfinished
        if (state, turn.initial) in KEPT:
            yield "K", extra, KEPT[state, turn.initial]
        yield "R", CHANGE + extra, FOLLOWING[state]


def costs_before(turn: Turn, after: tuple) -> tuple:
    """Least costs from before a turn to the end, by the role before it."""
    least = [min(cost + after[to] for _, cost, to in choices(turn, state)) for state in range(4)]
    for _ in range(3):  # turns inserted before it
        least = [min(least[state], INSERT + least[FOLLOWING[state]]) for state in range(4)]
    return tuple(least)


def walk(turns: list[Turn], state: int, end: tuple) -> Iterator[tuple[str, int]]:
    """The cheapest edits from ``state`` on, least in ASCII order among equals, as
    letters with the role afterwards; ``end`` holds the costs after the last turn."""
    size = isqrt(len(turns)) + 1
    starts = range(0, len(turns), size)
    checkpoints, costs = {}, end
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % size == 0:
            checkpoints[at + 1] = costs
        costs = costs_before(turns[at], costs)
    for start in starts:
        block = turns[start:start + size]
        after = [checkpoints.get(start + size, end)]
        for turn in reversed(block):
            after.append(costs_before(turn, after[-1]))
        here = after.pop()
        for turn in block:
            following, letter = after.pop(), "I"
            while letter == "I":
                ways = [(way, cost + following[to], to) for way, cost, to in choices(turn, state)]
                ways.insert(1, ("I", INSERT + here[FOLLOWING[state]], FOLLOWING[state]))
                letter, state = next((way, to) for way, cost, to in ways if cost == here[state])
                yield letter, state
            here = following


# ----- conversations as ranges of turns --------------------------------------------------
def _ordered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, in ranges (``part``) that
    follow each other; ``first`` tells whether role and text are new."""
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    distinct = (turns.select("conv_id", F.col("turn").cast("bigint"), *text)
                .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    distinct = cut_lineage(distinct, "distinct-turns")
    firsts = cut_lineage(distinct.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"),
                                          F.col("text").alias("_text")).agg(F.min(F.struct("turn")).alias("_first")),
                         "first-turns")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("text") == F.col("_text"))
    order = ["conv_id", "turn", "role", "text"]
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    return cut_lineage(
        distinct.join(firsts, same).select(
            *order, "copies", F.col("turn").eqNullSafe(F.col("_first.turn")).alias("first"), (last == "").alias("blank"),
            (~last.isin(".", "!", "?")).alias("unfinished"))
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "turn-ranges")


def _steps(rows: Iterable[dict]) -> Iterator[tuple[Turn, dict, str | None]]:
    """Turns with their row and fault: of copies, the first one may stay."""
    for row in rows:
        initial, copies = row["role"][:1], row["copies"]
        if row["blank"]:
            yield Turn(initial, False, copies), row, "blank"
            continue
        if row["first"]:
            yield Turn(initial, row["unfinished"], 0), row, "truncated" if row["unfinished"] else None
            copies -= 1
        if copies:
            yield Turn(initial, False, copies), row, "duplicate"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, some in groupby(rows, lambda row: (row["conv_id"], row["part"])):
        yield key, list(_steps(some))


def _by_part(ranges: DataFrame) -> DataFrame:
    return ranges.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")


def _range_row(conv: int | None, part: int, kind: pa.DataType, found: list, initial: str | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"conv_id": conv, "part": part, "found": found, "initial": initial}],
        schema=pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("found", pa.list_(kind)), ("initial", pa.string())]))


def _borders(ranges: DataFrame) -> dict[tuple, tuple]:
    """For each range of a conversation that has several: the role before it, the
    costs after it and the initial of the turn before it.

    Only the first and last conversation of a range can go on in another, so that
    the driver gets two rows for each range at most.
    """
    several = ranges.groupBy("conv_id").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    shared = [row[0] for row in several.select("conv_id").collect()]
    if not shared:
        return {}
    matching = F.col("conv_id").isin([c for c in shared if c is not None])
    cut = _by_part(ranges.where(matching | F.col("conv_id").isNull() if None in shared else matching))

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, part), steps in _parts(batches):
            table = []
            for to in range(4):
                costs = tuple(0.0 if state == to else inf for state in range(4))
                for turn, _, _ in reversed(steps):
                    costs = costs_before(turn, costs)
                table.append(costs)
            yield _range_row(conv, part, pa.float64(), [t[s] for s in range(4) for t in table], steps[-1][0].initial)

    tables = sorted(cut.mapInArrow(through, "conv_id bigint, part int, found array<double>, initial string").collect(),
                    key=lambda r: (r["conv_id"] is not None, r["conv_id"] or 0, r["part"]))
    ends, following = {}, None
    for row in reversed(tables):
        if following is None or following["conv_id"] != row["conv_id"]:
            end = END
        else:
            end = tuple(min(following["found"][4 * s + to] + end[to] for to in range(4)) for s in range(4))
        ends[row["conv_id"], row["part"]] = end
        following = row

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, steps in _parts(batches):
            turns, last = [turn for turn, _, _ in steps], []
            for state in range(4):
                to = state
                if ends[key][state] < inf:
                    for _, to in walk(turns, state, ends[key]):
                        pass
                last.append(to)
            yield _range_row(*key, pa.int64(), last)

    exits = {(r[0], r[1]): r[2] for r in cut.mapInArrow(
        leave, "conv_id bigint, part int, found array<bigint>, initial string").collect()}
    borders, before = {}, None
    for row in tables:
        key = row["conv_id"], row["part"]
        if before is None or before["conv_id"] != row["conv_id"]:
            state, initial = START, None
        else:
            state, initial = exits[before["conv_id"], before["part"]][state], before["initial"]
        borders[key] = state, ends[key], initial
        before = row
    return borders


EDITS = ("conv_id bigint, part int, place bigint, turn bigint, edit string, role string, text string, fault string, "
         "illegal boolean")
EDITS_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("turn", pa.int64()),
                         ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
                         ("illegal", pa.bool_())])


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``turns`` sound.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are taken by number, null first, then by role and text.  The result has one row
    for each turn and each inserted one, in the order of conv_id, part and place:

    * edit: K keep, R change the role to user or assistant, D delete, I insert an
      empty turn; keeping is free, deleting costs 4, the others 3;
    * role and text afterwards (of deleted turns, before);
    * fault, the first that holds: ``blank`` and ``duplicate`` turns must go,
      ``truncated`` ones, without a mark at the end, cost 3 more if they stay;
    * illegal: the turn before it should not come before one of this role.

    Null roles and texts count as a blank; a null conv_id is a conversation too.
    """
    ranges = _ordered(turns)
    borders = _borders(ranges)
    lasts = {}
    for conv, part in borders:
        lasts[conv] = max(part, lasts.get(conv, part))

    def edits(key: tuple, steps: list) -> Iterator[dict]:
        state, end, previous = borders.get(key, (START, END, None))
        waiting = iter(steps)
        for letter, state in walk([turn for turn, _, _ in steps], state, end):
            if letter == "I":
                yield {"edit": "I", "role": NAMES[state], "text": ""}
                continue
            turn, row, fault = next(waiting)
            for _ in range(max(turn.gone, 1)):
                illegal = previous is not None and previous + turn.initial not in SOUND
                yield {"edit": letter, "role": NAMES[state] if letter == "R" else row["role"], "text": row["text"],
                       "turn": row["turn"], "fault": fault, "illegal": illegal}
                previous = turn.initial
        while END[state] and lasts.get(key[0], key[1]) == key[1]:
            state = FOLLOWING[state]
            yield {"edit": "I", "role": NAMES[state], "text": ""}

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for key, steps in _parts(batches):
            for place, edit in enumerate(edits(key, steps)):
                rows.append({"conv_id": key[0], "part": key[1], "place": place, "turn": None, "fault": None,
                             "illegal": False, **edit})
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema=EDITS_ARROW)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=EDITS_ARROW)

    return _by_part(ranges).mapInArrow(repaired, EDITS)


# ----- figures of conversations ---------------------------------------------------------
FIGURES = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")
PRICES = {"K": 0, "R": CHANGE, "D": DELETE, "I": INSERT}


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`'s result: turn numbers
    missing between the first and last, turns with each fault, illegal
    neighbours, the edits' cost and letters, and the SHA-256 of the repaired
    conversation, written as ``role:text`` lines.

    A digest is made from front to back, so one task reads a conversation's
    edits, one at a time.
    """
    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, some in groupby(rows, lambda row: row["conv_id"]):
            found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            digest, letters, separator = hashlib.sha256(), [], ""
            least, most, numbers = None, None, 0
            for row in some:
                letters.append(row["edit"])
                found["cost"] += PRICES[row["edit"]]
                found["illegal"] += row["illegal"]
                if row["fault"]:
                    found[row["fault"]] += 1
                if row["turn"] is not None and row["turn"] != most:  # ascending
                    least, most, numbers = row["turn"] if least is None else least, row["turn"], numbers + 1
                if row["edit"] != "D":
                    found["cost"] += UNFINISHED * (row["fault"] == "truncated")
                    digest.update(f"{separator}{row['role']}:{row['text']}".encode())
                    separator = "\n"
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv, "gaps": most - least + 1 - numbers if numbers else 0, **found, "audit": "".join(letters),
                "repaired_sha256": digest.hexdigest()}], schema=FIGURES_ARROW)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").mapInArrow(figures, FIGURES)


FIGURES_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                           for name, kind in (field.split() for field in FIGURES.split(", "))])
