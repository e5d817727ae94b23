"""Exact de-duplication of a growing corpus by a streaming ledger of content digests.

A streaming query keeps, for each digest ever seen, the smallest document id, where
that document's content lies, and how many documents have the digest. The state
lives on disk (RocksDB), is checkpointed and never expires, so a copy is found
however late it arrives. Documents that share a digest are then compared byte by
byte with the one whose place the ledger names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.staging import sent_if_small, staged
from loglens.sources.storage import is_directory, join_path

_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each partition has a store of its own, which would reserve megabytes before it holds anything.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_SMALL = 1_000_000  # rows of one 64-bit number that may be sent to every task


def normalised(text: str = "text") -> Column:
    """A text with each run of ASCII white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _place() -> Column:
    """Sorts documents by id, null last; rows with equal ids by file and row."""
    at = F.col("_metadata")
    return F.struct(
        F.col("doc_id").isNull().alias("unknown"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        at["file_path"].alias("file"),
        at["row_index"].alias("row"),
    )


def _corpus(spark: SparkSession, path: str, stream: bool) -> DataFrame:
    schema = "doc_id bigint, text string"
    if not stream:
        return spark.read.schema(schema).parquet(path)
    if not is_directory(spark, path):
        parent, _, leaf = path.rpartition("/")
        path = f"{parent}/{{{leaf}}}"  # the file source watches folders and patterns
    return spark.readStream.schema(schema).parquet(path)


def update_ledger(spark: SparkSession, corpus: str, ledger: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Bring the ledger up to date with the Parquet files under ``corpus``, each read once ever.

    Copies are counted in every task before the shuffle, so a text with very many copies costs one row per
    task. Each run continues from the state of the last one, and a run
    that was stopped repeats its batch without counting it twice.
    """
    seen = _corpus(spark, corpus, stream=True).select(digest(normalised()).alias("digest"), _place().alias("place"))
    state = seen.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(ledger, "changes", f"batch={number}"))

    before = {name: spark.conf.get(name, None) for name in _STORE}
    for name, value in _STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", join_path(ledger, "state"))
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """digest, first (the place of the document with the smallest id) and n, as of the last batch."""
    place = "struct<unknown: boolean, doc_id: bigint, file: string, row: bigint>"
    schema = f"digest string, first {place}, n bigint, batch bigint"
    changes = spark.read.schema(schema).parquet(join_path(ledger, "changes"))
    last = changes.groupBy("digest").agg(F.max_by(F.struct("first", "n"), "batch").alias("last"))
    return last.select("digest", "last.first", "last.n")


def exact_duplicates(
    spark: SparkSession, corpus: str, ledger: str, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``corpus`` is a Parquet table with doc_id and text; other columns are not read. Texts are equal if they are
    identical once each run of ASCII white space is one space; null is the empty text. Returns one row per document:
    doc_id, keep_id (the smallest id among equal texts), group_size, kept and
    text_sha256. Of rows with equal ids, and in groups where all ids are null, each row that has the smallest id is kept.

    Texts with equal digests but different bytes form groups of their own.
    """
    update_ledger(spark, corpus, ledger, digest)
    known = staged(read_ledger(spark, ledger).where("n > 1"), "dedup")
    hits = sent_if_small(known.select(F.xxhash64("digest").alias("hit")).distinct(), _SMALL)

    rows = _corpus(spark, corpus, stream=False).select("doc_id", normalised().alias("text"), _place().alias("place"))
    rows = rows.withColumn("digest", digest(F.col("text"))).withColumn("text_sha256", sha256(F.col("text")))
    rows = rows.join(hits, F.xxhash64("digest") == F.col("hit"), "left")
    # Only texts with a hit are kept for the comparison.
    rows = rows.select("doc_id", "place", "digest", "text_sha256", F.when(F.col("hit").isNotNull(), F.col("text")).alias("text"))
    rows = staged(rows, "dedup")

    copies = rows.where("text is not null")
    firsts = copies.join(known.select("digest", "first"), "digest").where(F.col("place") == F.col("first"))
    compared = copies.join(firsts.select("digest", F.col("text").alias("first_text")), "digest")
    other = F.when(F.col("text") != F.col("first_text"), F.col("text"))
    compared = staged(compared.select("doc_id", "text_sha256", "digest", other.alias("other")), "dedup")
    groups = compared.groupBy("digest", "other").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    same = (compared.digest == groups.digest) & compared.other.eqNullSafe(groups.other)
    grouped = compared.join(groups, same).select("doc_id", "keep_id", "group_size", "text_sha256")
    single = rows.where("text is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return grouped.unionByName(single).select("doc_id", "keep_id", "group_size", kept, "text_sha256")
