"""The language model against a plain version with dictionaries, on made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tableprep.llm import language_model

WORDS = "the old house stands near a river where people walk and the trees grow behind the house".split()


def made_up_texts(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    return [(i, " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "."]) for _ in range(rnd.randint(0, 40))))
            for i in range(n)]


def tokens_of(text: str | None, order: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lower = lower.replace(blank, " ")
    return ["<s>"] * (order - 1) + [w for w in lower.split(" ") if w] + ["</s>"]


class PlainModel:
    def __init__(self, texts: list, order: int):
        self.order, self.counts = order, {order: Counter()}
        for text in texts:
            words = tokens_of(text, order)
            self.counts[order].update(tuple(words[i - order + 1:i + 1]) for i in range(order - 1, len(words)))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.seen = Counter(w for t in texts for w in tokens_of(t, 1))
        self.off, self.after = {}, {n: defaultdict(list) for n in self.counts}
        for n, grams in self.counts.items():
            self.off[n] = language_model.discounts(*[sum(c == k for c in grams.values()) for k in (1, 2, 3, 4)])
            for gram, count in grams.items():
                self.after[n][gram[:-1]].append(count)

    def chance(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.seen) + 1)
        n, followed = len(gram), self.after[len(gram)].get(gram[:-1])
        if not followed:
            return self.chance(gram[1:])
        count, off = self.counts[n][gram], self.off[n]
        left = sum(off[min(c, 3)] for c in followed)
        return (max(count - off[min(count, 3)], 0) + left * self.chance(gram[1:])) / sum(followed)

    def score(self, text: str | None) -> tuple:
        words = tokens_of(text, self.order)
        total, here = sum(self.seen.values()), words[self.order - 1:]
        return (len(here), sum(w in self.seen for w in here), total,
                sum(math.log10((self.seen[w] + 0.5) / (total + 0.5 * (len(self.seen) + 1))) for w in here),
                sum(math.log10(self.chance(tuple(words[i - self.order + 1:i + 1])))
                    for i in range(self.order - 1, len(words))))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 200)
    odd = [(900, None), (901, ""), (902, " \t\n"), (None, "The House"), (None, None), (3, "repeated key"), (3, "repeated key"),
           (903, "Ünïcode ÄÖ house"), (904, "river\vhouse\x85old the"), (905, "the house " * 3000)]
    learned, scored = made_up_texts(1, 60) + odd, made_up_texts(2, 40) + odd + [(906, "never seen words"), (907, "never")]
    schema = "doc_id bigint, text string, block string, name string"
    train, test = (spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(3) for rows in (learned, scored))
    path = str(tmp_path / "model")
    language_model.train(train, path, order=order, shards=5)
    plain = PlainModel([t for _, t in learned], order)
    got = sorted(language_model.score(test, path).collect(), key=lambda r: (r[0] is None, r[0] or 0, r["score"]))
    want = sorted([(k, *plain.score(t)) for k, t in scored], key=lambda r: (r[0] is None, r[0] or 0, r[5]))
    assert [tuple(r)[:4] for r in got] == [w[:4] for w in want]
    for row, expected in zip(got, want):
        assert tuple(row)[4:] == pytest.approx(expected[4:], rel=1e-9)


def test_chances_of_all_words_add_up_to_one():
    plain = PlainModel([t for _, t in made_up_texts(4, 50)], 3)
    for history in [("<s>", "<s>"), ("the", "old"), ("never", "seen")]:
        every = sum(plain.chance((*history, word)) for word in plain.seen) + plain.chance((*history, "unknown"))
        assert every == pytest.approx(1)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    language_model.train(none, str(tmp_path / "model"))
    assert language_model.score(none, str(tmp_path / "model")).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert language_model.score(some, str(tmp_path / "model")).first()["score"] == 0


def test_packed_numbers_come_back():
    import numpy as np
    numbers = np.array([0, 1, 2**40, -5], np.int64)
    assert (language_model.unpack(language_model.pack(numbers)) == numbers).all()
    keys = np.array([3, 9, 2**64 - 1], np.uint64)
    assert (language_model.unpack_ascending(language_model.pack_ascending(keys)) == keys).all()
