"""File-system helpers: paths, existence, markers and per-date locks.

They go through Hadoop's FileSystem API of the running session, so they
work the same on local disk, HDFS or an object store.
"""

from __future__ import annotations

import contextlib
import threading
import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, or None when it is not on a mounted disk."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files in a folder; none when there is no such folder."""
    fs, p = _fs(spark, path)
    return {f.getPath().getName() for f in fs.listStatus(p)} if fs.exists(p) else set()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging areas, its own lock)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class DateLockedError(RuntimeError):
    """Another writer holds the lock of this date."""


@contextlib.contextmanager
def date_lock(spark: SparkSession, lock_dir: str, date: str, lease_s: float = 600, settle_s: float = 1):
    """Allow one writer per date: a lock file that the writer renews while it runs.

    ``createNewFile`` is atomic on HDFS and object stores with conditional
    writes; a second writer for the same date fails fast instead of mixing
    its output with ours.  The lock of a run that was killed is not renewed
    any more; after ``lease_s`` seconds the next run writes its own id into it
    and, if that id still stands after ``settle_s`` seconds, holds the lock.
    """
    path = f"{lock_dir.rstrip('/')}/date={date}.lock"
    own = uuid.uuid4().hex
    fs, p = _fs(spark, path)
    if not fs.createNewFile(p):
        age = time.time() - fs.getFileStatus(p).getModificationTime() / 1000
        if age <= lease_s:
            raise DateLockedError(f"date {date} is being written by another run (lock {path})")
        write_marker(spark, path, own)
        time.sleep(settle_s)
        if read_marker(spark, path) != own:
            raise DateLockedError(f"another run took over the lock of date {date} (lock {path})")
    write_marker(spark, path, own)
    done = threading.Event()

    def renew() -> None:
        while not done.wait(lease_s / 4):
            write_marker(spark, path, own)

    renewer = threading.Thread(target=renew, daemon=True)
    renewer.start()
    try:
        yield
    finally:
        done.set()
        renewer.join()
        fs.delete(p, False)
