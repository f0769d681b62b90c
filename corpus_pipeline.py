"""From raw documents to token files: the training corpus in five stages.

Each stage takes the documents that the one before kept, and its result is
written before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.columns import q
from tableprep.llm import decontamination, jobs, mixing, quality, simhash
from tableprep.session import cut_lineage, scratch_folder
from tableprep.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs, name="__quality").where("__quality >= 0.5").select(*map(q, docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in a few bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents chosen by the mixture's weights, each used once at most."""
    chosen = mixing.mix(docs, jobs.mixture_levels(), jobs.MIX, budget_share=0.8, seed=42, epoch="__epoch")
    return chosen.select(*map(q, docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the chosen documents, and where each one's ids lie."""
    return jobs.tokenize(docs, scratch_folder(spark, "corpus-tokens"))


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
