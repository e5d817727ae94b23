"""Token ids in entropy-coded binary files that decode in parallel.

A data set is a folder with ``data/*.rans`` and ``index``, a Parquet table with
one row per block. A file holds, all little-endian:

- a table of token frequencies, shared by its blocks: the scale in bits and
  the number of tokens (two 32-bit numbers), their ids, their weights (32 bits each);
- blocks that decode independently. A block begins with five 64-bit numbers:
  documents, tokens, lanes, words and the CRC-32 of what follows. Then come the documents' ids
  (64 bits), a byte each that is 1 if the id is known, their token counts (64 bits), the lanes'
  states (64 bits) and the coded words (32 bits).

The index is the list of checkpoints: file, offset and length of each block, and
the number of tokens before it in the data set.
"""

from __future__ import annotations

import array
import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from loglens.llm import files
from loglens.llm.caches import held
from loglens.llm.rans import Decoder, Table, encode
from loglens.llm.staging import running_totals, spread, staged
from loglens.sources.storage import join_path

_INDEX = "part int, block int, path string, offset bigint, length bigint, documents bigint, tokens bigint"
_FILE_TOKENS = 12_000_000  # a file and its table cover about so many tokens, held in memory while it is written
_BLOCK_TOKENS = 500_000


class _Words(dict):
    """Ids of words, each written behind ``lead``, encoded when first met."""

    def __init__(self, tokenizer, lead: str) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.lead, self.encode, self.model = lead, tokenizer.encode, tokenizer.model
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.marks = lru_cache(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha():
            ids = [*self.encode(self.lead + word, add_special_tokens=False).ids]
        else:
            # Letters stay together and apart from what follows, so the model can take them as they are.
            # The model writes a space as U+0120 and leaves ASCII letters.
            plain = "\u0120" * len(self.lead) + stem if stem.isascii() else self.letters(self.lead + stem)[0][0]
            ids = [t.id for t in self.model.tokenize(plain)]
            if stem != word:
                ids += self.marks(word[len(stem) :])
        ids = array.array("I", ids).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of words.

    Such a tokenizer splits before a space or line feed that stands alone, and behind such a
    line feed, so what lies between these places encodes on its own. Texts with
    other white space are encoded whole.
    """

    def __init__(self, path: str, remember: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._first, self._next = _Words(self._tokenizer, ""), _Words(self._tokenizer, " ")
        self._line = self._first["\n"]
        self._remember = remember

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        words = text.split()
        gaps = len(words) - 1
        if len(text) != sum(map(len, words)) + gaps or text.count(" ") + text.count("\n") != gaps:
            return array.array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        for known in (self._first, self._next):
            if len(known) > self._remember:
                known.clear()
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self._first[first] + b"".join(map(self._next.__getitem__, rest)))
        return self._line.join(lines)


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, so that later tasks know the words of earlier ones."""
    return held(("tokenizer", path), lambda: WordTokenizer(path))


def _file_bytes(docs: list[tuple[int | None, bytes]]) -> tuple[list[bytes], list[tuple[int, int]]]:
    """The parts of one file (its table, then its blocks), and each block's documents and tokens."""
    ids = np.frombuffer(b"".join(d[1] for d in docs), "<u4")
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    table = Table.of(symbols, counts[symbols])
    rank = np.zeros(len(counts), np.int64)
    rank[symbols] = np.arange(len(symbols))
    parts = [np.array([table.bits, len(symbols)], "<u4").tobytes() + symbols.astype("<u4").tobytes()]
    parts[0] += table.weights.astype("<u4").tobytes()
    sizes = np.array([len(d[1]) // 4 for d in docs])
    block = (np.cumsum(sizes) - sizes) // _BLOCK_TOKENS  # a document belongs to the block it begins in
    firsts = np.flatnonzero(np.diff(block, prepend=-1))
    blocks, at = [], 0
    for first, last in zip(firsts, [*firsts[1:], len(docs)]):
        own, tokens = docs[first:last], int(sizes[first:last].sum())
        states, words = encode(rank[ids[at : at + tokens]], table)
        at += tokens
        body = b"".join(
            (
                np.array([d[0] or 0 for d in own], "<i8").tobytes(),
                bytes(d[0] is not None for d in own),
                sizes[first:last].astype("<i8").tobytes(),
                states.astype("<u8").tobytes(),
                words.astype("<u4").tobytes(),
            )
        )
        head = np.array([len(own), tokens, len(states), len(words), zlib.crc32(body)], "<i8")
        parts.append(head.tobytes() + body)
        blocks.append((len(own), tokens))
    return parts, blocks


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every document's whole text and write the ids in ascending doc_id order.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, at the same place on every machine.
    ``end_id`` follows each document. A null text is empty; null ids come first; rows with equal ids are all written,
    ordered by their texts' hashes. Other columns are ignored. An empty table gives an index
    without rows.

    Each task sorts and encodes one range of ids and keeps one file's tokens in
    memory. A repeated task writes new files, and only those of the task that
    succeeded are in the index.
    """
    data = files.resolved(docs.sparkSession, join_path(path, "data"))
    files.make_folder(data)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[int | None, bytes]] = []
        size, done = 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal held, size, done
            name = join_path(data, f"{part:06d}-{uuid.uuid4().hex}.rans")
            parts, blocks = _file_bytes(held)
            rows, offset = [], len(parts[0])
            with files.writer(name) as out:
                out.write(parts[0])
                for body, (documents, tokens) in zip(parts[1:], blocks):
                    out.write(body)
                    rows.append((part, done, name, offset, len(body), documents, tokens))
                    offset, done = offset + len(body), done + 1
            held, size = [], 0
            types = [pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _INDEX.split(", ")])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = encoder.encode(text.as_py() or "") + end
                held.append((doc_id.as_py(), ids))
                size += len(ids) // 4
                if size >= _FILE_TOKENS:
                    yield flush()
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = ordered.orderBy("doc_id", F.xxhash64("text"))
    blocks = staged(ordered.mapInArrow(run, _INDEX), "tokens")
    placed = running_totals(blocks, [F.col("part"), F.col("block")], {"first_token": "tokens"}, "tokens")
    placed.write.parquet(join_path(path, "index"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a data set: doc_id, start (the ids of all documents before it), n_tokens and ids.

    ``ids`` is binary: little-endian unsigned 32-bit numbers. Blocks decode
    independently, and a block whose checksum or stream is wrong raises ValueError.
    """
    index = spark.read.parquet(join_path(path, "index"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, decoder, file = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != opened:
                    if file:
                        file.close()
                    opened, file = row["path"], files.reader(row["path"])
                    bits, n = np.frombuffer(file.read(8), "<u4").tolist()
                    symbols, weights = np.frombuffer(file.read(8 * n), "<u4").reshape(2, n)
                    decoder = Decoder(Table(symbols, weights.astype(np.int64), bits))
                file.seek(row["offset"])
                yield from _decoded(decoder, file.read(row["length"]), row["first_token"])

    blocks = index.select("path", "offset", "length", "first_token")
    return spread(blocks, "path").sortWithinPartitions("path", "offset").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _decoded(decoder: Decoder, block: bytes, first_token: int) -> Iterator[pa.RecordBatch]:
    documents, tokens, lanes, words, checksum = np.frombuffer(block[:40], "<i8").tolist()
    body = memoryview(block)[40:]
    if zlib.crc32(body) != checksum:
        raise ValueError("the block's checksum is wrong")
    edges = np.cumsum([0, 8 * documents, documents, 8 * documents, 8 * lanes, 4 * words])
    ids, known, sizes, states, stream = (
        np.frombuffer(body[a:b], t) for a, b, t in zip(edges, edges[1:], ("<i8", "u1", "<i8", "<u8", "<u4"))
    )
    data = decoder.decode(tokens, states, stream).astype("<u4").tobytes()
    ends = np.cumsum(sizes)
    columns = [
        pa.array(ids, mask=known == 0),
        pa.array(first_token + ends - sizes),
        pa.array(sizes),
        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary()),
    ]
    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])


def written_tokens(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write documents' tokens under ``path`` and describe each from what the files hold.

    Returns doc_id, start, n_tokens and ids_crc32, the CRC-32 of its ids.
    """
    write_tokens(docs, path, tokenizer)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
