"""Readers and writers: parquet tables, text logs, report folders and storage helpers."""
from loglens.sources.storage import join_path, run_folder, shared_dir
from loglens.sources.tables import SCHEMAS, read_table, stream_table

__all__ = [
    "SCHEMAS",
    "join_path",
    "read_table",
    "run_folder",
    "shared_dir",
    "stream_table",
]
