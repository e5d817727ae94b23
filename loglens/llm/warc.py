"""Web pages as WARC archives, and archives read back as a table of chunks.

Archives are WARC 1.1 files with one gzip member per record. Reading yields rows of at most
``chunk_bytes`` of payload, numbered within their record, each with the digest of the payload
so far, so a record of any size passes through in bounded memory.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import files
from loglens.llm.staging import sent_if_small, spread, staged
from loglens.sources.storage import join_path

_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 18
_SMALL = 500_000  # rows of about 80 bytes that may be sent to every task
_CHUNKS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("chunk", pa.int64()),
        ("data", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("last", pa.bool_()),
    ]
)
_CHUNK_COLUMNS = (
    "page_id bigint, record_type string, refers_to bigint, chunk bigint, data binary, "
    "payload_bytes bigint, payload_digest string, last boolean"
)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _write_record(
    out: pa.NativeFile, page_id: int | None, url: str | None, payload: pa.Buffer, digest: str, first: int | None, date: str
) -> int:
    """Write one compressed record slice by slice; ``first`` is the page that a revisit refers to. Returns its length."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields |= {"WARC-Refers-To": _urn(first), "WARC-Profile": _PROFILE}
        payload = payload[:0]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    head = f"WARC/1.1\r\n{head}Content-Length: {len(answer) + len(payload)}".encode() + _END
    pack, size = zlib.compressobj(5, zlib.DEFLATED, 31), 0
    slices = (payload[at : at + _READ] for at in range(0, len(payload), _READ))
    for part in chain((head + answer,), slices, (_END, None)):
        piece = pack.flush() if part is None else pack.compress(part)
        out.write(piece)
        size += len(piece)
    return size


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, split_bytes: int = 32 << 20) -> None:
    """Write one record per page under ``path``, with an index of places where reading can begin.

    The payload is the html in UTF-8, empty for null. Among equal payloads of at least ``least_bytes``
    bytes, the page with the smallest id is stored and the others refer to it; pages that share that id are all stored.
    Null ids and urls are allowed, and a page without an id is never referred to. Other columns are ignored.

    A task writes one archive. A repeated task writes a new one, and only those of
    tasks that succeeded are in the index.
    """
    archives = files.resolved(pages.sparkSession, join_path(path, "archives"))
    files.make_folder(archives)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    repeated = sent_if_small(staged(repeated, "warc"), _SMALL)
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = join_path(archives, f"{uuid.uuid4().hex}.warc.gz")
        out, splits, begin, at = None, [], 0, 0
        for batch in batches:
            for page_id, url, payload, digest, first in zip(*batch.columns):
                out = out or files.writer(name)
                at += _write_record(out, page_id.as_py(), url.as_py(), payload.as_buffer(), digest.as_py(), first.as_py(), date)
                if at - begin >= split_bytes:
                    splits.append((begin, at - begin))
                    begin = at
        if out:
            out.close()
            splits += [(begin, at - begin)] if at > begin else []
            columns = [pa.array([name] * len(splits)), *(pa.array(c, pa.int64()) for c in zip(*splits))]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "offset", "length"])

    records = pages.join(repeated, "digest", "left").select(
        F.col("page_id").cast("bigint"), "url", "payload", "digest", refers.cast("bigint").alias("refers_to")
    )
    index = records.mapInArrow(run, "path string, offset bigint, length bigint")
    index.write.parquet(join_path(path, "index"))


class _Member:
    """One record of an archive, decompressed as it is read."""

    def __init__(self, file: pa.NativeFile, rest: bytes) -> None:
        self._file, self._raw = file, rest
        self._unpack, self._ready = zlib.decompressobj(31), b""

    def read(self, most: int) -> bytes:
        """Up to ``most`` more bytes, none at the record's end."""
        while not self._ready and not self._unpack.eof:
            self._raw = self._raw or self._file.read(_READ)
            if not self._raw:
                raise ValueError("the archive ends inside a record")
            self._ready = self._unpack.decompress(self._raw, _READ)
            self._raw = self._unpack.unconsumed_tail
        out, self._ready = self._ready[:most], self._ready[most:]
        return out

    def fields(self) -> dict[str, str]:
        """The header that ends at the next empty line, names in lower case."""
        head = b""
        while _END not in head:
            more = self.read(_READ)
            if not more:
                raise ValueError("a record has no complete header")
            head += more
        head, _, rest = head.partition(_END)
        self._ready = rest + self._ready
        lines = head.decode().split("\r\n")[1:]
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def rest(self) -> bytes:
        """What was read from the file behind this record; the record is read to its end first."""
        while self.read(_READ):
            pass
        return self._unpack.unused_data


def _chunks(member: _Member, chunk_bytes: int) -> Iterator[tuple]:
    head = member.fields()
    answer = member.fields()
    kind, size = head["warc-type"], int(answer["content-length"])
    expected = head["warc-payload-digest"].removeprefix("sha256:")
    about = (_page_of(head["warc-record-id"]), kind, _page_of(head.get("warc-refers-to")))
    if kind == "revisit":
        yield (*about, 0, b"", size, expected, True)
        return
    digest, done, number = hashlib.sha256(), 0, 0
    while True:
        data = b""
        while len(data) < min(chunk_bytes, size - done):
            more = member.read(min(chunk_bytes, size - done) - len(data))
            if not more:
                raise ValueError(f"record {about[0]} is cut short")
            data += more
        digest.update(data)
        done += len(data)
        if done == size and digest.hexdigest() != expected:
            raise ValueError(f"record {about[0]} does not have its digest")
        yield (*about, number, data, done, digest.hexdigest(), done == size)
        number += 1
        if done == size:
            return


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Read archives as rows of page_id, record_type, refers_to, chunk (from 0), data, payload_bytes and payload_digest.

    The last two describe the payload up to the chunk's end; ``last`` marks a record's final chunk. A revisit is
    one row without data that describes the payload it refers to. A damaged record raises ValueError.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                with files.reader(split["path"]) as file:
                    file.seek(split["offset"])
                    end, rest = split["offset"] + split["length"], b""
                    while file.tell() - len(rest) < end:
                        member = _Member(file, rest)
                        for row in _chunks(member, chunk_bytes):
                            rows.append(row)
                            held += len(row[4])
                            if held >= 4 * chunk_bytes or len(rows) >= 5000:
                                yield _batch(rows)
                                rows, held = [], 0
                        rest = member.rest()
        if rows:
            yield _batch(rows)

    index = spark.read.parquet(join_path(path, "index"))
    return spread(index, "path", "offset").mapInArrow(run, _CHUNK_COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CHUNKS)], schema=_CHUNKS)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages as archives under ``path`` and describe each record as read back from them."""
    write_archives(pages, path)
    return read_chunks(pages.sparkSession, path).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
