"""Conversation repair against trying out all edits.  All turns are made up."""

import hashlib
import math
import random
import re
from functools import lru_cache
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tableprep.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, edit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple]) -> tuple:
    """Figures of one conversation; ``turns`` in order, as (turn, role, text)."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(at: int, last: str, inserted: int = 0) -> tuple:
        """(cost, letters, texts) from turn ``at`` on, after a role's initial."""
        ways = []
        if at == len(turns):
            ways += [(0, "", ())] if last in ("", "a") else []
        else:
            _, role, text = turns[at]
            cost, letters, texts = best(at + 1, last)
            ways.append((cost + 4, "D" + letters, texts))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                for letter, new, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if new[0] == NEXT[last] or (letter == "K" and new[0] == "s" and not last):
                        cost, letters, texts = best(at + 1, new[0])
                        ways.append((cost + price + extra, letter + letters, (f"{new}:{text}", *texts)))
        if inserted < 3:
            new = NEXT[last]
            cost, letters, texts = best(at, new, inserted + 1)
            ways.append((cost + 3, "I" + letters, ({"u": "user:", "a": "assistant:"}[new], *texts)))
        return min(ways, default=(math.inf, "", ()))

    cost, letters, texts = best(0, "")
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(texts).encode()).hexdigest())


def made_up_turns(rnd: random.Random, conv: int | None, n: int) -> list[tuple]:
    return [(conv, rnd.choice([None, *range(n + 2)]), rnd.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
             rnd.choice(["Yes.", "No", " ", None, "", f"Text {rnd.randint(0, 9)}.\n", f"Cut {rnd.randint(0, 9)}"])) for _ in range(n)]


def expected(rows: list[tuple]) -> dict:
    order = sorted(((c, t, r or " ", " " if x is None else x) for c, t, r, x in rows),
                   key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], r[3]))
    return {conv: plain_repair([r[1:] for r in some]) for conv, some in groupby(order, lambda r: r[0])}


def repaired(spark, rows: list[tuple]) -> dict:
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return {r[0]: tuple(r)[1:] for r in conversations.report(conversations.repair(turns)).collect()}


def test_repairs_equal_trying_out_all_edits(spark):
    rnd = random.Random(2)
    rows = [row for conv in [None, *range(150)] for row in made_up_turns(rnd, conv, rnd.randint(1, 9))]
    assert repaired(spark, rows) == expected(rows)


def test_a_conversation_over_many_tasks(spark):
    """Most turns belong to one conversation, which is cut into several ranges."""
    rnd = random.Random(3)
    rows = made_up_turns(rnd, 5, 400) + [(5, 1000 + i, "user", f"Turn {i}.") for i in range(60)]
    rows += [row for conv in (1, 9) for row in made_up_turns(rnd, conv, 6)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
        edits = conversations.repair(turns)
        assert edits.where("conv_id = 5").agg(F.count_distinct("part")).first()[0] > 2
        assert repaired(spark, rows) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("length", [0, 1, 2, 7, 50])
def test_checkpoints_change_nothing(length):
    rnd = random.Random(length)
    turns = [conversations.Turn(rnd.choice("suat"), rnd.random() < 0.3, rnd.choice([0, 0, 0, 2])) for _ in range(length)]
    letters = list(conversations.walk(turns, conversations.START, conversations.END))
    costs = conversations.END
    for turn in reversed(turns):
        costs = conversations.costs_before(turn, costs)
    paid, state, waiting = 0, conversations.START, iter(turns)
    for letter, to in letters:
        paid += conversations.INSERT if letter == "I" else next(
            c for way, c, _ in conversations.choices(next(waiting), state) if way == letter)
        state = to
    assert paid + conversations.END[state] == costs[conversations.START]
    assert len(re.sub("I", "", "".join(x for x, _ in letters))) == length


def test_no_conversations(spark):
    assert repaired(spark, []) == {}
