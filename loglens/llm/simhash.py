"""Near-duplicate groups by SimHash, found through an inverted index of fingerprint bytes.

A text's fingerprint has 64 bits, read as eight bytes with fixed positions.
Two fingerprints that differ in at most d bits differ in at most d bytes, so
they share at least 8 - d bytes in place. A posting list for a single byte
would hold 1/256 of all fingerprints and its pairs would grow with the square
of the corpus. The index therefore keys its lists by 8 - d positions at once:
a pair stands in a common list exactly when its tally of shared bytes can
reach the minimum, and no list holds more than 256^d fingerprints. The tally
of each pair in a list is counted, and the pairs that pass are verified
on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.staging import staged

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK = 1 << 16  # shingles hashed at a time, so that long texts need little memory
_CELLS = 1 << 21  # pairs compared at a time


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text as an unsigned number.

    A-Z are lower-cased and words are separated by ASCII white space. Each
    shingle of ``shingle_words`` words votes with its XXH64, repeats included,
    and a bit is set if over half of the votes set it. A text with fewer words
    is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, last, _BLOCK):
        part = words[at : min(at + _BLOCK, last) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (BIGINT, the same 64 bits) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _close_pairs(lists: np.ndarray, sets: np.ndarray, first_set: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs within ``max_bits`` bits in posting lists of one length, each from the first list that has it."""
    n = lists.shape[1]
    found = []
    for i in range(n - 1):
        step = max(1, _CELLS // (n - i))
        for at in range(0, len(lists), step):
            block = lists[at : at + step]
            left = np.broadcast_to(block[:, i : i + 1], (len(block), n - i - 1))
            right = block[:, i + 1 :]
            differ = left ^ right
            shared = differ.view(np.uint8).reshape(*differ.shape, 8) == 0
            tally = np.packbits(shared, axis=2, bitorder="little")[:, :, 0]
            keep = (first_set[tally] == sets[at : at + step, None]) & (np.bitwise_count(differ) <= max_bits)
            found.append(np.stack([left[keep], right[keep]], axis=1))
    return np.concatenate(found)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once. Every pair is returned once.
    """
    least = 8 - max_bits
    position_sets = list(combinations(range(8), least))
    masks = [sum(255 << (8 * p) for p in s) for s in position_sets]
    # For each set of shared positions, as bits of a byte, the first key set inside it; -1 below the minimum.
    first_set = np.array(
        [next((k for k, s in enumerate(position_sets) if all(m >> p & 1 for p in s)), -1) for m in range(256)]
    )
    keys = F.array(
        *(
            F.struct(F.lit(k).cast("tinyint").alias("k"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("v"))
            for k, m in enumerate(masks)
        )
    )
    lists = (
        prints.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key.k", "key.v")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("k", "members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, column = np.asarray(batch.column(0)), batch.column(1)
            offsets = np.asarray(column.offsets)
            values = np.asarray(column.values).view(np.uint64)
            sizes = np.diff(offsets)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                members = values[offsets[rows][:, None] + np.arange(size)]
                pairs = _close_pairs(members, sets[rows], first_set, max_bits).view(np.int64)
                for at in range(0, len(pairs), 100_000):
                    part = pairs[at : at + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array(part[:, 0]), pa.array(part[:, 1])], names=["a", "b"])

    return lists.mapInArrow(run, "a bigint, b bigint")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Fingerprints link at ``max_bits`` or fewer differing bits, and a group is
    all that links reach. Returns one row per input row: doc_id, fingerprint
    (BIGINT) and component_id, the smallest doc_id of the group.

    Equal fingerprints are joined before any search, so copies cost nothing
    more. Null and wordless texts have fingerprint zero and group like any
    other. Rows with a null doc_id are kept and never name a group unless all
    its ids are null. Other columns are ignored; an empty table gives no rows.
    """
    prints = staged(with_fingerprint(docs, shingle_words), "simhash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    labels = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits), "simhash")
    grouped = distinct.join(labels, distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
