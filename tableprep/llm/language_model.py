"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Training counts n-grams in blocks of documents and adds the counts up by hash,
one level of word sequences after the other.  The model is a table of sorted
hash arrays, cut into shards by hash.  Scoring sends each block's distinct word
sequences to the shards that hold them; a task writes its shard to a local file,
maps it into memory, looks the sequences up and sends the counts back.  No task
ever holds the whole model, which may be larger than any one machine's disk.

Words are what stands between white space, A-Z lower-cased; every text ends with
an end token, which is predicted like a word.  Words are known by 48-bit hashes and
sequences by 64-bit ones: among ten million words, a fifth of a pair is expected to
be taken for one word.
"""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.session import cut_lineage

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# White space stands for the marks at a text's ends, since no word holds any.
START, END = b"\t", b"\n"
# Tokens after which a block of documents is closed.
BLOCK_TOKENS = 1_500_000
REMEMBERED_WORDS = 200_000
# What is known of a word sequence: its count, and unless it has the full length,
# how often it occurs in training texts, and of the words that follow it the sum of
# their counts and the number of them with count 1, 2 and 3 or more.  At full
# length the count is that of occurrences, else that of distinct words before it.
FIELDS = 6
COUNT, OCCURS, FOLLOWED = 0, 1, 2


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.  It does so once the
    driver's memory is cleaned, which may take longer than disks have room."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


# ----- arrays in rows ---------------------------------------------------------------
def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, all their first bytes first, then all second ones."""
    columns = np.ascontiguousarray(values.reshape(-1)).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(columns.tobytes())


def unpack(content: bytes, kind: type = np.int64) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint8)
    return np.ascontiguousarray(columns.reshape(8, -1).T).view(kind).reshape(-1)


def pack_ascending(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_ascending(content: bytes) -> np.ndarray:
    return np.cumsum(unpack(content, np.uint64), dtype=np.uint64)


# ----- word sequences ---------------------------------------------------------------
class WordHashes(dict):
    """Hashes of words, remembered for the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word) >> 16
        return value


def sequence_keys(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence; ``words`` holds the hashes place by place."""
    keys = words[0] << np.uint64(16)
    for following in words[1:]:
        keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB) + (following << np.uint64(16))
    return keys


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Ascending keys lie in ascending shards."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _slices(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    return ((s, slice(cuts[s], cuts[s + 1])) for s in range(shards) if cuts[s] < cuts[s + 1])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one: some are large."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _read_blocks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents in blocks: their keys, their numbers of tokens and all token
    hashes, each document after ``order - 1`` start marks."""
    known = WordHashes()
    start, end = [known[START]] * (order - 1), [known[END]]
    names, sizes, hashes, waiting = [], [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").translate(LOWER).split()
            hashes.append(np.fromiter(chain(start, map(known.__getitem__, words), end), np.uint64))
            names.append(name)
            sizes.append(len(words) + 1)
            waiting += len(words) + order
            if waiting >= BLOCK_TOKENS:
                yield names, np.array(sizes), np.concatenate(hashes)
                names, sizes, hashes, waiting = [], [], [], 0
    if names:
        yield names, np.array(sizes), np.concatenate(hashes)


def _places(sizes: np.ndarray, order: int) -> np.ndarray:
    """Where a block's tokens stand among its tokens and start marks."""
    return np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * (order - 1), sizes)


def _added_up(words: list[np.ndarray], stats: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct sequences in ascending order of their keys, with summed figures."""
    keys = sequence_keys(words)
    by_key = np.argsort(keys)
    keys = keys[by_key]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], [w[by_key[first]] for w in words], np.add.reduceat(stats[by_key], first, axis=0)


# ----- training ---------------------------------------------------------------------
COUNTS = "shard int, words array<binary>, stats binary"
LEVEL = "kind string, shard int, words array<binary>, stats binary, sums array<bigint>"


def _rows(columns: dict, schema: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([columns], schema=pa.schema(schema))


COUNTS_ARROW = [("shard", pa.int32()), ("words", pa.list_(pa.binary())), ("stats", pa.binary())]
LEVEL_ARROW = [("kind", pa.string()), *COUNTS_ARROW, ("sums", pa.list_(pa.int64()))]


def _by_shard(words: list[np.ndarray], stats: np.ndarray, shards: int) -> Iterator[dict]:
    """Figures of distinct sequences, one row for each shard; sorted by their
    first word there, which compresses well."""
    keys, words, stats = _added_up(words, stats)
    for shard, some in _slices(keys, shards):
        by_word = np.argsort(words[0][some])
        first, *rest = (w[some][by_word] for w in words)
        yield {"shard": shard, "words": [pack_ascending(first), *map(pack, rest)],
               "stats": pack(stats[some][by_word].T)}


def train(docs: DataFrame, path: str, text: str = "text", order: int = 2, shards: int | None = None) -> None:
    """Learn from every text of ``docs`` and store the model in the new folder ``path``.

    ``order`` is the length of the longest word sequences.  ``shards`` should
    grow with the texts, as the session's number of shuffle partitions does,
    which is taken if none is given.  A null text counts as empty.  Other
    columns are ignored.  Without any rows, every word is equally likely.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sizes, hashes in _read_blocks(batches, order):
            at = _places(sizes, order)
            words = [hashes[at - back] for back in range(order - 1, -1, -1)]
            for row in _by_shard(words, np.ones((len(at), 1), np.int64), shards):
                yield _rows(row, COUNTS_ARROW)

    counts = docs.select(F.lit(None).cast("bigint"), F.col(text).cast("binary")).mapInArrow(count, COUNTS)
    for level in range(order, 0, -1):
        counts.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
            _level_maker(level, order, shards), LEVEL).write.partitionBy("kind").parquet(f"{path}/level-{level}")
        release_shuffles(spark)
        counts = _stored(spark, path, level, "below").select("shard", "words", "stats")
    spark.createDataFrame([(order, shards)], "order int, shards int").coalesce(1).write.parquet(f"{path}/shape")


def _fields(level: int, order: int) -> int:
    return 1 if level == order else FIELDS


def _level_maker(level: int, order: int, shards: int):
    """Adds up the figures of each shard's sequences: a row of kind ``model``
    with the sorted hashes, and rows of kind ``below`` for the level of
    sequences that are one word shorter."""

    def finish(shard: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        words = [np.concatenate(w) for w in zip(*(p[0] for p in parts))]
        keys, words, stats = _added_up(words, np.concatenate([p[1] for p in parts]))
        count, occurs = stats[:, COUNT], stats[:, min(OCCURS, stats.shape[1] - 1)]
        real = count > 0
        sums = [int(x) for x in (real.sum(), occurs.sum(), count.sum(), *((count == n).sum() for n in (1, 2, 3, 4)),
                                 (count >= 3).sum())]
        yield _rows({"kind": "model", "shard": shard, "words": [pack_ascending(keys)], "stats": pack(stats.T),
                     "sums": sums}, LEVEL_ARROW)
        if level > 1 and real.any():
            count, occurs = count[real], occurs[real]
            ending, before = np.zeros((2, len(count), FIELDS), np.int64)
            ending[:, OCCURS], ending[:, COUNT] = occurs, 1
            before[:, FOLLOWED:] = np.stack([count, count == 1, count == 2, count >= 3], axis=1)
            shorter = [np.concatenate([a[real], b[real]]) for a, b in zip(words[1:], words[:-1])]
            for row in _by_shard(shorter, np.concatenate([ending, before]), shards):
                yield _rows({"kind": "below", **row}, LEVEL_ARROW)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for row in _each(batches):
            if row["shard"] != current and parts:
                yield from finish(current, parts)
                parts = []
            current = row["shard"]
            first, *rest = row["words"]
            parts.append(([unpack_ascending(first), *(unpack(w, np.uint64) for w in rest)],
                          unpack(row["stats"]).reshape(_fields(level, order), -1).T))
        if parts:
            yield from finish(current, parts)

    return make


def _stored(spark: SparkSession, path: str, level: int, kind: str) -> DataFrame:
    return spark.read.schema(LEVEL).parquet(f"{path}/level-{level}").where(F.col("kind") == kind)


# ----- the model's figures ------------------------------------------------------------
def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What is taken off counts of 0, 1, 2 and 3 or more, by the numbers of
    sequences with count 1 to 4.  Where these are too few to tell, a half, one
    and one and a half are taken off."""
    if not (ones and twos and threes and fours):
        return [0.0, 0.5, 1.0, 1.5]
    y = ones / (ones + 2 * twos)
    found = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return [0.0, *(min(max(d, 0.05), n) for n, d in enumerate(found, 1))]


def model_figures(spark: SparkSession, path: str) -> dict:
    """Order, shards, training tokens and words, and each level's discounts."""
    order, shards = spark.read.parquet(f"{path}/shape").first()
    levels = {}
    for level in range(1, order + 1):
        sums = _stored(spark, path, level, "model").agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(8)])
        levels[level] = [int(x) for x in sums.first()]
    words, tokens, total, ones, twos, _, _, more = levels[1]
    return {"order": order, "shards": shards, "tokens": tokens, "words": words, "first": [total, ones, twos, more],
            "discounts": {level: discounts(*sums[3:7]) for level, sums in levels.items()}}


# ----- scoring ----------------------------------------------------------------------
MESSAGE = "block bigint, level int, shard int, kind int, names array<bigint>, keys binary, stats binary"
MESSAGE_ARROW = [("block", pa.int64()), ("level", pa.int32()), ("shard", pa.int32()), ("kind", pa.int32()),
                 ("names", pa.list_(pa.int64())), ("keys", pa.binary()), ("stats", pa.binary())]
TEXTS, MODEL, QUESTION, ANSWER = range(4)


def _message(block: int, level: int, shard: int, kind: int, names: list | None = None, keys: bytes | None = None,
             stats: bytes | None = None) -> pa.RecordBatch:
    return _rows({"block": block, "level": level, "shard": shard, "kind": kind, "names": names, "keys": keys,
                  "stats": stats}, MESSAGE_ARROW)


def _sequences(hashes: np.ndarray, at: np.ndarray, level: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the sequences of ``level`` words end that scoring looks up, and their
    keys: those that end in a token, and below full length those before a token."""
    wanted = np.zeros(len(hashes), bool)
    wanted[at] = True
    if level < order:
        wanted[at - 1] = True
    ends = np.flatnonzero(wanted)
    return ends, sequence_keys([hashes[ends - back] for back in range(level - 1, -1, -1)])


def score(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text under the model stored at ``path``.

    Returns one row for each row of ``docs``: ``key`` (an integer), n_tokens
    (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (each token for itself, half a count added to each) and score.
    A null text counts as empty: only its end is scored.  Repeated and null keys
    are kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    figures = model_figures(spark, path)
    order, shards = figures["order"], figures["shards"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as numbers of their block's own words."""
        first = TaskContext.get().partitionId() << 32
        for block, (names, sizes, hashes) in enumerate(_read_blocks(batches, order), first):
            codes, words = pd.factorize(hashes)
            ascending = np.argsort(words)
            codes, words = np.argsort(ascending)[codes], words[ascending]
            yield _message(block, 0, 0, TEXTS, names, pack_ascending(words), pack(np.concatenate([sizes, codes])))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            _, sizes, words, codes = _numbered_texts(row)
            for level in range(1, order + 1):
                keys = sequence_keys([words]) if level == 1 else np.unique(
                    _sequences(words[codes], _places(sizes, order), level, order)[1])
                for shard, some in _slices(keys, shards):
                    yield _message(row["block"], level, shard, QUESTION, keys=pack_ascending(keys[some]))

    # written once, so that questions and scores come from the same blocks
    texts = cut_lineage(docs.select(F.col(key).cast("bigint"), F.col(text).cast("binary")).mapInArrow(number, MESSAGE),
                        "numbered-texts")
    questions = texts.mapInArrow(ask, MESSAGE)
    for level in range(1, order + 1):
        questions = questions.unionByName(_stored(spark, path, level, "model").select(
            F.lit(level).alias("level"), "shard", F.lit(MODEL).alias("kind"), F.col("words")[0].alias("keys"), "stats"),
            allowMissingColumns=True)
    answers = cut_lineage(questions.repartition(shards, "level", "shard").sortWithinPartitions("level", "shard", "kind")
                          .mapInArrow(_look_up(order), MESSAGE), "answers")
    release_shuffles(spark)
    return (texts.unionByName(answers).repartition(shards, "block")
            .sortWithinPartitions("block", "kind", "level", "shard").mapInArrow(_scorer(figures), SCORES)
            .withColumnRenamed("name", key))


def _numbered_texts(row: dict) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and numbers of tokens of a block's texts, the hashes of its distinct
    words in ascending order, and the number of the word at each place."""
    names, numbers = row["names"], unpack(row["stats"])
    return names, numbers[:len(names)], unpack_ascending(row["keys"]), numbers[len(names):]


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in a nameless local file, mapped into memory."""
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _look_up(order: int):
    """Answers questions from the shard that comes before them."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, stats = None, None, None
        for row in _each(batches):
            here = row["level"], row["shard"]
            fields = _fields(row["level"], order)
            if row["kind"] == MODEL:
                held, keys = here, _mapped(unpack_ascending(row["keys"]))
                stats = _mapped(unpack(row["stats"]).reshape(fields, -1))
                continue
            wanted = unpack_ascending(row["keys"])
            found = np.zeros((fields, len(wanted)), np.int64)
            if held == here:
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[place] == wanted
                found[:, hit] = stats[:, place[hit]]
            yield _message(row["block"], *here, ANSWER, stats=pack(found))

    return look_up


SCORES = ("name bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def _scorer(figures: dict):
    order, tokens, words = figures["order"], figures["tokens"], figures["words"]

    def scores(names: list, sizes: np.ndarray, distinct: np.ndarray, codes: np.ndarray,
               answers: list[np.ndarray]) -> pa.RecordBatch:
        at, hashes = _places(sizes, order), distinct[codes]
        chance = np.full(len(at), 1 / (words + 1))
        total, ones, twos, more = figures["first"]
        followed, left = np.array([total]), np.array([[ones, twos, more]]).T
        before = np.zeros(len(at), int)
        for level, found in enumerate(answers, 1):
            # interpolate: what is taken off the counts after a history goes to its shorter form
            off = np.array(figures["discounts"][level])
            number = codes
            if level > 1:
                ends, keys = _sequences(hashes, at, level, order)
                number = np.zeros(len(hashes), int)
                number[ends] = np.unique(keys, return_inverse=True)[1]
            kept = np.maximum(found[COUNT] - off[np.minimum(found[COUNT], 3)], 0)[number[at]]
            sums, spread = followed[before], (off[1:] @ left)[before]
            chance = np.where(sums > 0, (kept + spread * chance) / np.maximum(sums, 1), chance)
            if level == 1:
                occurs = found[min(OCCURS, len(found) - 1)][number[at]]
            if level < order:
                followed, left, before = found[FOLLOWED], found[FOLLOWED + 1:], number[at - 1]
        base = np.log10((occurs + 0.5) / (tokens + 0.5 * (words + 1)))
        first = np.cumsum(sizes) - sizes
        known, base, chance = (np.add.reduceat(x, first) for x in ((occurs > 0).astype(np.int64), base, np.log10(chance)))
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), pa.array(sizes), pa.array(known), pa.array(np.full(len(sizes), tokens)),
             pa.array(base), pa.array(chance)],
            names=["name", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def finish(texts: dict, answers: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
        return scores(*_numbered_texts(texts), [np.concatenate(answers[n], axis=1) for n in range(1, order + 1)])

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, answers = None, {}
        for row in _each(batches):
            if row["kind"] == TEXTS:
                if texts:
                    yield finish(texts, answers)
                texts, answers = row, {}
            else:
                answers.setdefault(row["level"], []).append(unpack(row["stats"]).reshape(_fields(row["level"], order), -1))
        if texts:
            yield finish(texts, answers)

    return score_blocks
