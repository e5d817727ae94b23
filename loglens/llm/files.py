"""Binary files that tasks write to and read from the shared folder, on any store pyarrow can open.

Paths are resolved on the driver, so that tasks open the same store as Spark does.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from loglens.sources.storage import filesystem

#: Hadoop's names for stores that pyarrow knows by another one.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def renamed(uri: str) -> str:
    """A full address as pyarrow writes it."""
    scheme, colon, rest = uri.partition(":")
    rest = "//" + rest if colon and not rest.startswith("//") else rest
    return f"{_SCHEMES.get(scheme, scheme)}:{rest}"


def resolved(spark: SparkSession, path: str) -> str:
    """The full address of a path, which without a scheme lies in Hadoop's default store."""
    jvm_fs, jpath = filesystem(spark, path)
    return renamed(jvm_fs.makeQualified(jpath).toUri().toString())


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def make_folder(uri: str) -> None:
    store, path = _open(uri)
    store.create_dir(path, recursive=True)


def writer(uri: str) -> pa.NativeFile:
    store, path = _open(uri)
    return store.open_output_stream(path, compression=None)


def reader(uri: str) -> pa.NativeFile:
    """A file opened for reads at any position."""
    store, path = _open(uri)
    return store.open_input_file(path)


def table_rows(uri: str, columns: list[str]) -> list[dict]:
    """The rows of a small Parquet folder; none if there is no such folder."""
    store, path = _open(uri)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return []
    return pq.read_table(path, columns=columns, filesystem=store, partitioning=None).to_pylist()
