"""Spelling variants against comparing all pairs of made-up words."""

import random
import re
from collections import Counter

from tableprep.llm import spelling


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict) -> list[tuple]:
    found = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[word] = form, n, len(others), counts[form] if form else None

    def root(word: str) -> str:
        return root(found[word][0]) if found[word][0] else word

    return sorted((w, form, root(w), n, n_near, form_n) for w, (form, n, n_near, form_n) in found.items())


def test_variants_equal_comparing_all_pairs(spark):
    rnd = random.Random(3)
    bases = ["aabbaa", "river", "houses", "élève", "ÀÉÿab", "zzzzz"]
    words = []
    for _ in range(2500):
        word = rnd.choice(bases)
        for _ in range(rnd.choice([0, 0, 1, 1, 2])):
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "b", "é", word[at] * 2]) + word[at + 1:]
        words.append(word)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    rows = spark.createDataFrame([(w, 1, "x") for w in [*words, None, "", "rare words"]], "word string, n int, root string")
    got = spelling.spelling_variants(rows.repartition(3)).collect()
    assert len(counts) > 100
    assert sorted((tuple(r) for r in got)) == plain_variants(counts)


def test_forms_are_followed_to_the_end(spark):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(11)] + [("x", "y")], "word string, root string")
    assert {tuple(r) for r in spelling.follow(links).collect()} == {(str(i), "11") for i in range(11)} | {("x", "y")}


def test_words_of_texts(spark):
    texts = [(1, "Don't STOP-me, ÉLÈVE Über 3x"), (2, None), (3, ""), (None, "no key"), (4, "a" * 70_000 + " Ж ok")]
    got = spelling.text_words(spark.createDataFrame([(*t, "w") for t in texts], "doc_id int, text string, word string"))

    def lower(run: str) -> str:
        return "".join(c.lower() if c < "[" else c for c in run)

    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        ((k, lower(run)) for k, t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")), key=str)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_vocabulary_is_never_broadcast(spark):
    vocabulary = spark.createDataFrame([("river", 9), ("rivers", 3)], "word string, n bigint")
    words = spark.createDataFrame([("river",)] * 9 + [("rivers",)] * 3, "word string")
    for table in (spelling.word_pairs(vocabulary), spelling.spelling_variants(words)):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
