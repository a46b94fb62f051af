"""File-system probes on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a
    one-file glob (file streams list folders, and a glob lists the file itself)."""
    if is_directory(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of every file's name, size and modification time under `path`, which may be a pattern.

    Metadata only: it changes whenever the table's files change, without reading them.
    """
    import hashlib
    fs, p = _fs_path(spark, path)
    entries = []
    for found in fs.globStatus(p) or []:
        it = fs.listFiles(found.getPath(), True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def new_run(out_dir: str) -> str:
    """A folder for one run's tables under `out_dir`, so that tables in use are never overwritten."""
    return posixpath.join(out_dir, "runs", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def finish_run(spark: SparkSession, run_dir: str) -> None:
    """Mark a run's tables as complete; from now on they are the current ones."""
    out_dir, name = posixpath.split(run_dir)
    create_mark(spark, posixpath.join(posixpath.dirname(out_dir), "finished", name))


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest finished run under `out_dir`."""
    finished = entry_names(spark, posixpath.join(out_dir, "finished"))
    return posixpath.join(out_dir, "runs", finished[-1]) if finished else None


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def create_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears at once or not at all."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()
