"""A store of log lines that finds texts without reading every file.

Lines are stored in batches of Parquet files. An index tells which runs of up to three characters each file holds, so a
search reads only files that hold all runs of a term. A batch counts once its note is written, and adding one
leaves the others as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.storage import join_path, path_exists, run_folder, write_note
from loglens.sources.tables import read_table

TERMS = ("pool exhausted", "user:4711", "ошибка")
_RUN = 3
_BITS = 21  # of a character's code point
_LINES = "source string, line_no bigint, value string"


def _runs(text: str) -> set[str]:
    """All runs of one to three characters."""
    return {text[i : i + n] for n in range(1, _RUN + 1) for i in range(len(text) - n + 1)}


def _different(codes: np.ndarray) -> np.ndarray:
    """The different numbers, in order."""
    codes = np.sort(codes)
    return codes[np.flatnonzero(np.diff(codes, prepend=-1))]


def _codes(values: list[str]) -> np.ndarray:
    """The different runs of three characters in values that line feeds join and end, each as a number.

    So every shorter run of a value begins one of these. Runs across a line feed rule out fewer files, but never one too many.
    """
    letters = np.frombuffer(("\n".join(values) + "\n\n").encode("utf-32-le"), "<u4").astype(np.int64)
    return _different(letters[:-2] << 2 * _BITS | letters[1:-1] << _BITS | letters[2:])


def _texts(codes: np.ndarray, n: int) -> list[str]:
    """Runs of ``n`` characters from their numbers."""
    letters = np.stack([codes >> _BITS * k & (1 << _BITS) - 1 for k in reversed(range(n))], axis=1)
    text = letters.astype("<u4").tobytes().decode("utf-32-le")
    return [text[i : i + n] for i in range(0, len(text), n)]


def _runs_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs in the lines of each file, which come together."""
    now, codes = None, []

    def found() -> pa.RecordBatch:
        threes = _different(np.concatenate(codes))
        runs = [r for n in range(1, _RUN + 1) for r in _texts(_different(threes >> _BITS * (_RUN - n)), n)]
        return pa.RecordBatch.from_arrays([pa.array([now] * len(runs)), pa.array(runs)], names=["file", "run"])

    for batch in batches:
        for file, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
            if file != now:
                if codes:
                    yield found()
                now, codes = file, []
            codes.append(_codes([value for _, value in rows]))
            if len(codes) > 16:
                codes = [_different(np.concatenate(codes))]
    if codes:
        yield found()


def store_lines(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Add lines to the store as a new batch, sorted by file and number, with its index.

    Lines delivered again are stored again; a search returns them once.
    """
    batch = uuid.uuid4().hex
    folder = join_path(store, "lines", batch)
    ordered = lines.where("value is not null").select("source", "line_no", "value").orderBy("source", "line_no")
    ordered.write.option("maxRecordsPerFile", 1_000_000).parquet(folder)
    stored = spark.read.schema(_LINES).parquet(folder).select(F.col("_metadata.file_name").alias("file"), "value")
    # Dealt out by a hash, as finding ranges would read all lines twice. Sorted by run, so that a search skips most pages of the index.
    # A run is listed once for each task that reads a part of the file.
    runs = stored.mapInArrow(_runs_of_files, "file string, run string").repartition("run")
    runs.sortWithinPartitions("run").write.parquet(join_path(store, "index", batch))
    write_note(spark, join_path(store, "batches", batch), "complete")


def _batches(spark: SparkSession, store: str) -> list[str]:
    folder = join_path(store, "batches")
    if not path_exists(spark, folder):
        return []
    notes = spark.read.format("binaryFile").load(folder).select(F.substring_index("path", "/", -1))
    return sorted(r[0] for r in notes.collect() if "." not in r[0])


def _one_of(spark: SparkSession, runs: Sequence[str]) -> Column:
    """Whether a row of the index is for one of these runs, which come sorted.

    Parquet looks for single values in lists up to a set length. Of a longer one it takes the least and greatest, and would read
    all pages between them. Very many runs make longer lists, as conditions cannot be nested without end.
    """
    n = max(1, int(spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")), len(runs) // 100)
    return reduce(or_, (F.col("run").isin(runs[i : i + n]) for i in range(0, len(runs), n)), F.lit(False))


def files_with(spark: SparkSession, store: str, terms: Sequence[str]) -> list[str]:
    """The stored files that may hold one of the terms: those that hold all runs of it."""
    wanted = [(term, run) for term in terms for run in _runs(term) if len(run) == min(_RUN, len(term))]
    needed = spark.createDataFrame(wanted, "term string, run string")
    numbers = {term: sum(t == term for t, _ in wanted) for term in terms}
    batches = _batches(spark, store)
    if not batches:
        return []
    index = spark.read.schema("file string, run string").parquet(*(join_path(store, "index", b) for b in batches))
    index = index.withColumn("batch", F.element_at(F.split("_metadata.file_path", "/"), -2))
    hits = index.where(_one_of(spark, sorted({run for _, run in wanted}))).join(F.broadcast(needed), "run")
    hits = hits.groupBy("batch", "file", "term").agg(F.count_distinct("run").alias("n")).collect()  # one row per file and term at most
    return sorted({join_path(store, "lines", r.batch, r.file) for r in hits if r.n == numbers[r.term]})


def search_lines(spark: SparkSession, store: str, terms: Sequence[str] = TERMS) -> DataFrame:
    """The stored lines that contain a term as it stands, anywhere: ``term, source, line_no, value``.

    A line has a row for each different term in it. Only files that the index does not rule out are read.
    """
    terms = list(dict.fromkeys(terms))
    if not all(terms):
        raise ValueError("a term must have at least one character")
    files = files_with(spark, store, terms) if terms else []
    lines = spark.read.schema(_LINES).parquet(*files) if files else spark.createDataFrame([], _LINES)
    found = F.array_compact(F.array(*(F.when(F.col("value").contains(t), F.lit(t)) for t in terms)).cast("array<string>"))
    hits = lines.select(F.explode(found).alias("term"), "source", "line_no", "value")
    return hits.dropDuplicates(["term", "source", "line_no"])


def search_stored_lines(
    spark: SparkSession, root: str, terms: Sequence[str] = TERMS, store: str | None = None
) -> DataFrame:
    """Store ``log_lines`` in a new store, unless ``store`` names a filled one, and search it."""
    if store is None:
        store = run_folder(spark, "search")
        store_lines(spark, read_table(spark, root, "log_lines"), store)
    return search_lines(spark, store, terms)
