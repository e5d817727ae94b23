"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, sf_dir), where sf_dir holds the other tables, and returns a
DataFrame that is written before the next stage reads it. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, mixing, simhash, tokens, toxicity
from loglens.llm.queries import tokenizer_file
from loglens.llm.staging import staged, without
from loglens.sources.storage import run_folder
from loglens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without(docs, decontamination.benchmark_matches(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's share asks."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and list each one's place in them."""
    return tokens.written_tokens(docs, run_folder(spark, "corpus"), tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; return what the last one lists."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
