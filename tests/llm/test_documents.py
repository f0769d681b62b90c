"""Operators on documents, against plain Python over small made-up rows."""

import hashlib
import os
import random
import re
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableprep.llm import components, decontamination, exact_dedup, language_id, mixing, sharding, simhash, token_files

DOCS = "doc_id bigint, text string"
WORDS = "the house stands near a river and old trees grow behind it while people walk along quiet roads".split()


def some_text(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", ",", "."]) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and repeated keys."""
    rnd = random.Random(5)
    rows = [(i, some_text(rnd, rnd.randint(1, 60))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (None, "no key"), (None, None), (7, rows[7][1]), (7, "other"),
             (103, "don't “quote” – Ж 日本 語"), (104, some_text(rnd, 30_000)), (105, rows[3][1] + " "), (106, rows[3][1])]
    return rows


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_gives_the_tokenizers_ids(tokenizer):
    plain, encode = Tokenizer.from_str(tokenizer), token_files.Encoder(tokenizer)
    rnd = random.Random(1)
    texts = ["".join(rnd.choice("aB é\n\t '1½.,#s\xa0 ld") for _ in range(rnd.randint(1, 14))) for _ in range(3000)]
    for text in [*texts, "a<|endoftext|>b", "“x” – 日本 don't"]:
        assert encode(text) == array("I", plain.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_token_files_round_trip(spark, tmp_path, tokenizer):
    rows = odd_documents()
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), path, tokenizer, end_id=2)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_str(tokenizer)
    ids = {(k, t): (*plain.encode(t or "", add_special_tokens=False).ids, 2) for k, t in rows}
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4"))) for r in got) == \
        Counter((k, ids[k, t]) for k, t in rows)
    keys = [r["doc_id"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    ends = np.cumsum([r["n_tokens"] for r in got])
    assert [r["start"] for r in got] == [0, *ends[:-1]]
    one = token_files.fetch_documents(spark, path, [104]).collect()
    assert len(one) == 1 and tuple(np.frombuffer(one[0]["ids"], "<u4")) == ids[rows[-3]]


def test_token_files_of_no_documents(spark, tmp_path, tokenizer):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], DOCS), path, tokenizer, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1025])
def test_permutation_is_one(spark, n):
    places = spark.range(n).select(sharding.permuted(F.col("id"), n, 3).alias("p")).collect()
    assert sorted(r["p"] for r in places) == list(range(n))


def test_shards_are_even_and_reproducible(spark):
    rows = odd_documents() + [(9, "same")] * 60
    df = spark.createDataFrame(rows, DOCS).withColumn("Slot", F.lit("clashing name"))
    a = sharding.shard_rows(df.repartition(7), ["doc_id"], 8, seed=1).collect()
    slots = defaultdict(list)
    for r in a:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    b = sharding.shard_rows(df.repartition(3), ["doc_id"], 8, seed=1).collect()
    key = lambda r: (r["row_number"], r["doc_id"], r["text"], r["shard"], r["slot"])
    assert {key(r) for r in a} == {key(r) for r in b}
    assert sharding.shard_rows(df.limit(0), ["doc_id"], 8).count() == 0


def test_edit_distance_against_a_table():
    rnd = random.Random(2)
    for _ in range(300):
        p, t = ("".join(rnd.choice("ab c") for _ in range(rnd.randint(1, 9))) for _ in range(2))
        row = [0] * (len(t) + 1)  # a match may begin anywhere
        for i, a in enumerate(p, 1):
            row, last = [i], row
            for j, b in enumerate(t, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
        assert decontamination.edit_distance_within(p, t) == min(row), (p, t)


def test_leaks_with_edits_are_found(spark):
    rnd = random.Random(8)
    item = some_text(rnd, 40)
    edited = item.replace("house", "hause", 1).upper()
    docs = [(1, f"before {item} after"), (2, some_text(rnd, 300) + edited), (3, item[:len(item) // 2]), (4, None),
            (5, ""), (6, some_text(rnd, 200))]
    bench = spark.createDataFrame([(10, item), (11, None), (12, ""), (10, item)], "item_id bigint, text string")
    df = spark.createDataFrame(docs, DOCS)
    found = decontamination.find_leaks(df, bench).collect()
    assert Counter((r["doc_id"], r["item_id"]) for r in found) == {(1, 10): 2, (2, 10): 2}
    assert {r["distance"] for r in found if r["doc_id"] == 1} == {0}
    assert {r["doc_id"] for r in decontamination.without_leaks(df, bench).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(df, bench.limit(0)).count() == 0


def copies_by_hand(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key is None, key or 0, key))
    return Counter((row[3], min(g)[3], len(g), hashlib.sha256(body.encode()).hexdigest())
                   for body, g in groups.items() for row in g), len(groups)


@pytest.mark.parametrize("digest_bits", [256, 4])  # four bits force different texts onto one digest
def test_exact_copies(spark, tmp_path, digest_bits):
    rows = odd_documents()
    source = str(tmp_path / "docs")
    spark.createDataFrame(rows[:30], DOCS).repartition(2).write.parquet(source)
    state = str(tmp_path / "state")
    exact_dedup.find_copies(spark, source, state, digest_bits=digest_bits)
    spark.createDataFrame(rows[30:], DOCS).repartition(3).write.mode("append").parquet(source)
    got = exact_dedup.find_copies(spark, source, state, digest_bits=digest_bits, files_per_batch=2).collect()
    want, groups = copies_by_hand(rows)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == groups


def test_components(spark):
    rnd = random.Random(4)
    edges = [(rnd.randint(0, 150), rnd.randint(0, 150)) for _ in range(90)] + [(200, i) for i in range(201, 240)]
    edges += [(i, i + 1) for i in range(300, 340)] + [(5, 5), (None, 3)]
    parent = {n: n for e in edges if None not in e for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    got = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {n: root(n) for n in linked} and len(got) == len(linked)


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_links_connect_what_is_near(spark, monkeypatch):
    rnd = random.Random(6)
    prints = [rnd.getrandbits(64) for _ in range(60)]
    for p in prints[:30]:
        prints += [p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for _ in range(4)]
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    near = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    monkeypatch.setattr(simhash, "CHUNK", 3)  # groups are split and compared in parts
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = simhash.near_links(df, 4)
    found = {tuple(sorted(r)) for r in links.collect()}
    assert found <= near
    parts = [components.connected_components(spark.createDataFrame(list(e), "a bigint, b bigint")).collect()
             for e in (found, near)]
    assert set(parts[0]) == set(parts[1])


def test_near_duplicates(spark):
    rows = odd_documents()
    df = spark.createDataFrame(rows, DOCS)
    got = simhash.near_duplicates(df).select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("f"),
                                             "component_id").collect()
    assert Counter((r["doc_id"], r["f"]) for r in got) == Counter((k, f"{fingerprint_by_hand(t):016x}") for k, t in rows)
    waiting, groups = {fingerprint_by_hand(t) for _, t in rows}, 0
    while waiting:
        reached, groups = [waiting.pop()], groups + 1
        while reached:
            at = reached.pop()
            near = {p for p in waiting if (p ^ at).bit_count() <= 4}
            waiting -= near
            reached += near
    kept = simhash.drop_near_duplicates(df).collect()
    assert len(kept) == groups
    assert sum(r["text"] is None or not r["text"].strip() for r in kept) == 1
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rnd = random.Random(9)
    words = {"en": WORDS, "de": "das haus steht nahe am fluss und alte bäume wachsen dahinter während leute gehen".split()}
    rows = [(i, " ".join(rnd.choice(words[lang]) for _ in range(40)), lang) for i in range(60) for lang in words]
    df = spark.createDataFrame(rows + [(900, None, "en"), (901, "text", None)], f"{DOCS}, lang string")
    learned = language_id.learn_languages(df.where("doc_id % 3 > 0"))
    assert set(learned) == {"en", "de"}
    odd = spark.createDataFrame([(1000, None, "und"), (1001, "12 !", "und"), (1002, "", "und")], df.schema)
    for r in df.where("doc_id % 3 = 0 and doc_id < 900").unionByName(odd).withColumn(
            "found", language_id.identify_language(F.col("text"), learned)).collect():
        assert r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1
    assert df.select(language_id.identify_language(F.col("text"), {})["lang"].alias("l")).distinct().collect() == [("und",)]


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "x", 500.0), ("b", "y", 500.0),
                                    ("c", "x", 20.0)], "top string, leaf string, room double")
    got = {(r["top"], r["leaf"]): r["share"] for r in
           mixing.split_budget(leaves, ["top", "leaf"], [{"a": 1, "b": 2, "c": 1}, {"x": 1, "y": 1}], 400).collect()}
    # c can give 20 only; a and b share the rest by weight; a/x is short, so a/y takes over
    rest = 380 / 3
    assert got == pytest.approx({("c", "x"): 20, ("a", "x"): 10, ("a", "y"): rest - 10, ("b", "x"): rest, ("b", "y"): rest})


def test_what_is_shut_out_leaves_its_budget_to_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "shut", 500.0), ("b", "x", 500.0)], "top string, leaf string, room double")
    got = mixing.split_budget(leaves, ["top", "leaf"], [{}, {"shut": 0}], 200).collect()
    assert {(r["top"], r["leaf"]): r["share"] for r in got} == pytest.approx({("a", "x"): 10, ("a", "shut"): 0, ("b", "x"): 190})


def test_a_column_named_epoch_can_stay(spark):
    docs = spark.createDataFrame([(1, "one two", 77, 1.5)], "doc_id bigint, text string, epoch int, `a.b` double")
    chosen = mixing.mix(docs, {"source": F.lit("s")}, [{}], budget_share=1.0, epoch="use")
    assert [tuple(r) for r in chosen.collect()] == [(1, "one two", 77, 1.5, 0)]
    assert mixing.mix(docs, {"source": F.lit("s")}, [{}], budget_share=1.0).first()["epoch"] == 0


def test_items_match_whole_words(spark):
    docs = spark.createDataFrame([(1, "The party was long"), (2, "This is art."), (3, "ART, they said"), (4, "arts")], DOCS)
    found = decontamination.find_leaks(docs, spark.createDataFrame([(5, "Art!")], "item_id bigint, text string"))
    assert {r["doc_id"] for r in found.collect()} == {2, 3}


def test_mixture_reaches_its_shares(spark):
    rnd = random.Random(3)
    rows = [(i, some_text(rnd, rnd.randint(1, 30)), rnd.choice(["s", "t", None])) for i in range(400)]
    df = spark.createDataFrame(rows + [(900, None, "s"), (901, "", "t")], f"{DOCS}, source string")
    args = ({"source": F.col("source")}, [{"s": 3, "t": 1, "": 0}])
    chosen = mixing.mix(df, *args, budget_share=0.6, max_epochs=2, seed=1)
    counts = {k: sum(len(t.split()) for _, t, s in rows if s == k) for k in ("s", "t", None)}
    got = Counter()
    for r in chosen.collect():
        got[r["source"]] += len((r["text"] or "").split())
    budget = 0.6 * sum(counts.values())
    assert got[None] == 0
    assert 0 <= got["s"] - min(budget * 3 / 4, 2 * counts["s"]) < 31
    assert 0 <= got["t"] - (budget - min(budget * 3 / 4, 2 * counts["s"])) < 31
    assert chosen.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(df.limit(0), *args, budget_share=0.5).count() == 0
