"""Where jobs keep their outputs, and file-system steps through Hadoop's API.

Output folders default to the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted driver see the
same files. Paths go through Hadoop's FileSystem, so HDFS, object stores and
local disks all work the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path parts with exactly one '/' between them."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise ValueError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
        "or pass an explicit output path"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job under the shared folder."""
    return join_path(shared_dir(spark), "loglens", job, uuid.uuid4().hex)


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = filesystem(spark, path)
    fs.mkdirs(jpath)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text as a file that is either missing or complete."""
    fs, jpath = filesystem(spark, path)
    make_dirs(spark, join_path(path, ".."))
    _, draft = filesystem(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, jpath):
        raise OSError(f"could not write {path}")


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of ``write_note``; None if there is no such file."""
    if not path_exists(spark, path):
        return None
    fs, jpath = filesystem(spark, path)
    file = fs.open(jpath)
    try:
        return bytes(file.readAllBytes()).decode()
    finally:
        file.close()


def finish_move(spark: SparkSession, src: str, dst: str) -> None:
    """Move the files of a complete output folder to ``dst``, the mark of completeness last.

    A move that stopped half-way is finished by calling this again, on any kind of store.
    """
    fs, jdst = filesystem(spark, dst)
    if path_exists(spark, join_path(dst, "_SUCCESS")):
        return
    fs.mkdirs(jdst)
    names = [f.getPath().getName() for f in fs.listStatus(filesystem(spark, src)[1])]
    for name in sorted(names, key=lambda n: n == "_SUCCESS"):
        if not fs.rename(filesystem(spark, join_path(src, name))[1], filesystem(spark, join_path(dst, name))[1]):
            raise OSError(f"could not move {name} from {src} to {dst}")
