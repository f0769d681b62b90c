"""Token-id files: documents as separately compressed id arrays.

A token folder holds two Parquet tables.  ``dictionary`` has one row: the
shared zstandard dictionary and its hash.  ``blocks`` holds the documents in
ascending key order: each row is a block of a few megabytes with the
compressed frames of consecutive documents, the dictionary hash, and an index
entry per document (key, byte offset and length of its frame, number of ids,
ids before it).  One document can therefore be read by slicing its frame out
of one block.  Ids are stored as little-endian unsigned 32-bit integers.

Spark writes the blocks, so a lost executor repeats its tasks and leaves no
half-written file behind.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_BYTES = 4 << 20
REMEMBERED = 400_000
INDEX = "array<struct<doc_id:bigint,offset:bigint,length:bigint,n_tokens:bigint,start:bigint>>"
BLOCKS = f"block int, dictionary_hash string, n_tokens bigint, index {INDEX}, frames binary"


def _byte_signs() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves,
    the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class Remembered(dict):
    """Texts with their ids, which are made when a text is first asked for.

    At most ``2 * REMEMBERED`` are kept, and those unused for longest are
    forgotten first.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[text] = ids
        return ids


class Encoder:
    """Encodes texts with a tokenizer, remembering words.

    A byte-level tokenizer first splits a text into words, numbers, signs and
    white space, and then encodes each piece for itself.  Texts of Latin-1
    characters are split by the same pattern here, and pieces seen before are
    looked up.  Other texts, texts with special tokens and other kinds of
    tokenizers are encoded in one go.
    """

    signs = _byte_signs()
    letters, numbers, space = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\\t-\\r \\x85\\xa0"
    pattern = re.compile(rf" ?[{letters}]+| ?[{numbers}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letters}{numbers}]+"
                         rf"|[{space}]+(?![^{space}])|[{space}]+")

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = str(self.tokenizer.pre_tokenizer)
        self.splits = (splitter.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in splitter
                       and self.tokenizer.normalizer is None)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.pieces = Remembered(self._piece)

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.splits or not _is_latin(text) or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def _piece(self, text: str) -> bytes:
        written = text.encode().decode("latin-1").translate(self.signs)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(tokenizer)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary for arrays like ``samples``; the samples' own
    bytes serve when there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text", sample_docs: int = 2000,
                      sample_chars: int = 4000, dictionary_bytes: int = 65_536) -> None:
    """Write ``docs`` to the token folder ``path`` in ascending ``key`` order.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  The
    dictionary is trained on the ids of about ``sample_docs`` documents
    (``sample_chars`` characters of each); every document is stored whole.

    A null or empty text is stored as the end id alone.  Rows with a null key
    come first; rows that share a key are all kept, ordered by text.  An empty
    table gives an empty folder that can be read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    share = sample_docs / max(rows.count(), 1)
    sample = (rows.where(F.abs(F.xxhash64("doc_id") % 1_000_000) < int(1_000_000 * share) + 1)
              .select(F.substring("text", 1, sample_chars)).limit(2 * sample_docs).collect())
    encode = Encoder(tokenizer)
    dictionary = train_dictionary([b for row in sample if (b := encode(row[0]))], dictionary_bytes)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, content binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")

    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value[0])
        end = b"" if end_id is None else array("I", [end_id]).tobytes()
        pack = _compressor(shared.value[1])
        index, frames, size, start, first, number = [], [], 0, 0, 0, 0

        def block() -> pa.RecordBatch:
            row = {"block": number, "dictionary_hash": name, "n_tokens": start - first, "index": index,
                   "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for doc_id, body in zip(batch.column(0), batch.column(1)):
                ids = encode(body.as_py()) + end
                frame = pack(ids)
                index.append({"doc_id": doc_id.as_py(), "offset": size, "length": len(frame),
                              "n_tokens": len(ids) // 4, "start": start})
                frames.append(frame)
                size, start = size + len(frame), start + len(ids) // 4
                if size >= BLOCK_BYTES:
                    yield block()
                    index, frames, size, first, number = [], [], 0, start, number + 1
        if index:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(blocks, BLOCKS)
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids``, the little-endian unsigned
    32-bit ids as binary (``numpy.frombuffer(ids, "<u4")``)."""
    dictionaries = _dictionaries(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpackers = {name: _decompressor(content) for name, content in dictionaries.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                before, name, index, frames = (batch.column(c)[row].as_py() for c in range(4))
                for at in range(0, len(index), 256):
                    some = index[at:at + 256]
                    ids = [unpackers[name](frames[x["offset"]:x["offset"] + x["length"]]) for x in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x["doc_id"] for x in some], pa.int64()),
                         pa.array([before + x["start"] for x in some], pa.int64()),
                         pa.array([x["n_tokens"] for x in some], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return (_placed_blocks(spark, path).select("before", "dictionary_hash", "index", "frames")
            .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def fetch_documents(spark: SparkSession, path: str, wanted: list[int]) -> DataFrame:
    """The ids of a few documents: only their own frames are decompressed."""
    dictionaries = _dictionaries(spark, path)

    @F.udf("binary")
    def unpack(name: str, frame: bytes) -> bytes:
        return _decompressor(dictionaries[name])(bytes(frame))

    holds = F.exists("index", lambda x: x["doc_id"].isin(wanted))
    entries = (_placed_blocks(spark, path).where(holds)
               .select("before", "dictionary_hash", "frames",
                       F.explode(F.filter("index", lambda x: x["doc_id"].isin(wanted))).alias("x")))
    frame = F.expr("substring(frames, int(x.offset) + 1, int(x.length))")
    return entries.select("x.doc_id", (F.col("before") + F.col("x.start")).alias("start"), "x.n_tokens",
                          unpack("dictionary_hash", frame).alias("ids"))


BLOCK_ARROW = pa.schema([
    ("block", pa.int32()), ("dictionary_hash", pa.string()), ("n_tokens", pa.int64()),
    ("index", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "offset", "length", "n_tokens", "start")]))),
    ("frames", pa.binary())])


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with the number of ids in all earlier parts.  There is one part
    per writing task, so the running total runs over that many rows."""
    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")))
    return blocks.join(F.broadcast(parts), "part")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r[0]: bytes(r[1]) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _compressor(dictionary: bytes):
    if not dictionary:
        return zstandard.ZstdCompressor(level=3).compress
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=shared).compress


def _decompressor(dictionary: bytes):
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdDecompressor(dict_data=shared).decompress
