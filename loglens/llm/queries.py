"""The operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    chat,
    decontamination,
    dedup,
    html_text,
    mixing,
    quality,
    resampling,
    secrets,
    simhash,
    tokens,
    toxicity,
    warc,
)
from loglens.sources.storage import run_folder
from loglens.sources.tables import table_path


def tokenizer_file() -> str:
    """The tokenizer that texts are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def chat_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, each described as read back."""
    return chat.formatted_conversations(conversations, tokenizer_file())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page and its length."""
    return html_text.main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix with weighted sources takes."""
    return mixing.mix_summary(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for every document, from a new ledger."""
    return dedup.exact_duplicates(spark, table_path(root, "documents"), run_folder(spark, "ledger"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, written to archives and read back."""
    return warc.archived_pages(_table(spark, root, "pages"), run_folder(spark, "warc"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.secret_summary(_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in token files, as read back from them."""
    return tokens.written_tokens(_table(spark, root, "documents"), run_folder(spark, "tokens"), tokenizer_file())


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much every document resembles the benchmark, and the place of those drawn for it."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))
