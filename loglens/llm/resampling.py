"""Documents drawn so that their words resemble those of a target, such as a set of benchmark texts.

Each run of one to three words falls into a bucket by its CRC-32. How much more common a bucket is in the target than
in the documents is its gain, and the sum of a document's gains, with hashed noise added, decides whether it is drawn.

The runs themselves are never built. A task makes an Aho-Corasick automaton of the distinct words
it meets, each bounded by delimiters and carrying its CRC and length. Scanning a
text emits these, and the CRC of a run follows from those of its words alone.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.staging import running_totals, staged

#: A-Z become a-z, digits and all bytes beyond ASCII stay, everything else separates words.
_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_CHUNK = 4 << 20  # bytes of text that are scanned at once


def _through(tables: np.ndarray, number: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """Each CRC with zero bytes appended, by the table of that number."""
    at = number << 8
    first, second, third, fourth = tables
    out = first.take(at + (crc & 255))
    out ^= second.take(at + (crc >> 8 & 255))
    out ^= third.take(at + (crc >> 16 & 255))
    out ^= fourth.take(at + (crc >> 24))
    return out


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """What appending zero bytes does to each of the four bytes of a CRC-32: 0 to 63 of them, and 64, 128, 256 and so on."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0xEDB88320), byte >> 1)
    short = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(64):
        short.append(byte[short[-1] & 255] ^ short[-1] >> 8)
    long = [short.pop()]
    for _ in range(24):
        long.append(_through(long[-1], 0, long[-1]))
    return np.concatenate(short, axis=1), long


_SHORT, _LONG = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts from those of their two parts and the length of the second."""
    out = _through(_SHORT, second_bytes & 63, first)
    if len(out) and second_bytes.max() > 63:
        for power, table in enumerate(_LONG):
            far = np.flatnonzero(second_bytes >> 6 + power & 1)
            out[far] = _through(table, 0, out[far])
    return out ^ second


class WordScanner:
    """Finds the words of texts with an automaton of the words that repeat in the first text it sees.

    Words that the automaton lacks get their CRC from their letters, so its size changes no result.
    """

    def __init__(self, most_words: int = 100_000) -> None:
        self._most, self._automaton = most_words, None

    def _learn(self, data: bytes) -> None:
        words = [w for w, n in Counter(data.split()).most_common(self._most) if n > 1]
        self._crcs = np.array([zlib.crc32(w) for w in words], np.uint32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            self._automaton.add_word(f" {word.decode('latin-1')} ", number)
        self._automaton.make_automaton()

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and CRC-32 of every word of a text whose words are parted by spaces, one at either end."""
        if self._automaton is None:
            self._learn(data)
        gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        before = np.flatnonzero(np.diff(gaps) > 1)
        starts, ends = gaps[before] + 1, gaps[before + 1]
        crcs, missing = np.zeros(len(starts), np.uint32), np.ones(len(starts), bool)
        if len(self._crcs):
            # One letter per byte, so that places in the text are places in the data.
            found = np.fromiter(chain.from_iterable(self._automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, found[:, 0])
            crcs[at], missing[at] = self._crcs[found[:, 1]], False
        new = np.flatnonzero(missing)
        crcs[new] = [zlib.crc32(data[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        return starts, ends - starts, crcs


def _chunks(texts: Sequence[str | None], size: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in chunks of about ``size`` bytes: the number of each part's text, how many words it repeats, and the part.

    A longer text is cut between words, and each later part repeats the two words before it.
    """
    rows, repeats, parts, held = [], [], [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").translate(_BYTES)
        at, last = 0, []
        while at < len(data):
            end = len(data)
            if end - at > size:
                end = data.rfind(b" ", at, at + size)
                end = end if end > at else data.find(b" ", at + size)
                end = end if end > 0 else len(data)
            part = data[at:end]
            rows.append(row)
            repeats.append(len(last))
            parts.append(b" ".join((*last, part)))
            held += len(part)
            if end < len(data):
                last = [*last, *part.rsplit(None, 2)[-2:]][-2:]
            at = end
            if held >= size:
                yield rows, repeats, parts
                rows, repeats, parts, held = [], [], [], 0
    if parts:
        yield rows, repeats, parts


def word_runs(
    texts: Sequence[str | None], scanner: WordScanner, chunk_bytes: int = _CHUNK
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of texts: the text's number and the CRC-32 of every run of one to three words, and whether it is one word."""
    for rows, repeats, parts in _chunks(texts, chunk_bytes):
        starts, sizes, crcs = scanner.words(b" " + b" ".join(parts) + b" ")
        begins = np.cumsum([1, *(len(p) + 1 for p in parts[:-1])])
        part = np.searchsorted(begins, starts, "right") - 1
        # A run belongs to a part if it ends behind the words that the part repeats.
        new = np.arange(len(part)) - np.searchsorted(part, part) >= np.array(repeats)[part]
        spaced = joined_crc(np.full(len(crcs), zlib.crc32(b" "), np.uint32), crcs, sizes)
        runs, found = crcs, [(part[new], crcs[new])]
        for more in (1, 2):
            runs = joined_crc(runs[:-1], spaced[more:], sizes[more:] + 1)
            inside = new[more:] & (part[more:] == part[: len(part[more:])])
            found.append((part[more:][inside], runs[inside]))
        of = np.array(rows)[np.concatenate([p for p, _ in found])]
        single = np.arange(len(of)) < len(found[0][0])
        yield of, np.concatenate([c for _, c in found]), single


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of the column ``text`` fall into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = WordScanner(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, crcs, _ in word_runs(batch.column(0).to_pylist(), scanner):
                total += np.bincount(crcs % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more common it is in the target, rounded down."""
    size = len(source)
    all_source, all_target = float(source.sum() + size), float(target.sum() + size)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    Returns one row per document: doc_id, n_features (its runs of one to three words), weight (the sum of their gains), score (weight
    plus noise that depends on ``seed`` and doc_id alone) and rank: 1, 2, 3 by score for the drawn ones, null for the others. Equal scores are ordered
    by doc_id. Documents with fewer than ``least_words`` words are never drawn.

    Words are letters a to z, digits and all characters beyond ASCII, in lower case for A to Z only. Null and empty texts have no words
    and weigh 0. A null doc_id counts as an empty one in the noise and comes first. Copies are drawn each on its own. Other columns are ignored; an empty table
    of documents gives an empty result, and an empty target gives gains by the documents alone.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in batches:
            words, features, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for of, crcs, single in word_runs(batch.column(1).to_pylist(), scanner):
                features += np.bincount(of, minlength=len(batch))
                words += np.bincount(of[single], minlength=len(batch))
                # Sums of whole numbers below 2^53 are exact in doubles.
                weight += np.bincount(of, gains[crcs % buckets], len(batch)).astype(np.int64)
            columns = [batch.column(0), *map(pa.array, (words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = rows.mapInArrow(weigh, "doc_id bigint, words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("bigint")
    rows = staged(rows.withColumn("score", F.col("weight") + noise), "resampling")

    long = F.col("words") >= least_words
    drawn = rows.where(long).count() * percent // 100
    ranked = rows.where(long).withColumn("one", F.lit(1))
    ranked = running_totals(ranked, [F.desc("score"), F.asc("doc_id")], {"before": "one"}, "resampling")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1).cast("bigint").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(rows.where(~long).select(*columns, F.lit(None).cast("bigint").alias("rank")))
