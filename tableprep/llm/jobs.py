"""The operators applied to the stored tables.

Every job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, works on the
whole table and returns one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import (decontamination, exact_dedup, language_id, language_model, main_text, mixing, quality, sharding,
                           simhash, token_files, url_rules)
from tableprep.session import scratch_folder
from tableprep.sources.tables import read_table, table_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 8
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}

# The mixture: a third of the tokens from the open crawl, the rest from other
# sources; half of each in English.
CRAWL = ["src0"]
MIX = [{"crawl": 1, "collected": 2}, {"en": 3, "de": 1, "fr": 1, "es": 1}, {}]


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content, from ``folder`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """Write the documents' ids to ``path`` and sum up what the files hold."""
    token_files.write_token_files(docs, path, tokenizer_json(), END_ID)
    stored = token_files.read_token_files(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, and per document where its ids lie."""
    return tokenize(read_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into shards of equal row counts."""
    placed = sharding.shard_rows(read_table(spark, data_dir, "documents"), ["doc_id"], SHARDS, seed=42)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact_dedup.find_copies(spark, table_path(data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by its address or its aliases."""
    return url_rules.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def held_out(doc_id: Column, fifth: int = 0) -> Column:
    """A fifth of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == fifth, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    languages = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_id.identify_language(F.col("text"), languages).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a document is good, for every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.train(docs, read_table(spark, data_dir, "labels")).score(docs).select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").isin(CRAWL), "crawl").otherwise("collected")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for a mixture, one row for each use."""
    chosen = mixing.mix(read_table(spark, data_dir, "documents"), mixture_levels(), MIX, budget_share=0.8,
                        max_epochs=2, seed=42)
    return chosen.select("doc_id", "epoch", mixture_levels()["domain"].alias("domain"), "lang", "source",
                         mixing.words(F.col("text")).alias("tokens"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model learned
    from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = scratch_folder(spark, "language-model")
    language_model.train(docs.where(~held_out(F.col("doc_id"), 1)), model)
    return language_model.score(docs, model).withColumn("held_out", held_out(F.col("doc_id"), 1))
