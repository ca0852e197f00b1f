"""File-system steps the writers need: listing, renaming, ages and small marker files.

They go through the Hadoop FileSystem of the session, so they work the same
on local disk, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created when missing."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def set_ages(spark: SparkSession, paths: list[str]) -> None:
    """Give the files modification times a second apart, the first the oldest and the last as new as the newest was."""
    found = [_fs(spark, path) for path in paths]
    newest = max((fs.getFileStatus(p).getModificationTime() for fs, p in found), default=0)
    for i, (fs, p) in enumerate(reversed(found)):
        wanted = newest - 1000 * i
        fs.setTimes(p, wanted, -1)
        if abs(fs.getFileStatus(p).getModificationTime() - wanted) >= 1000:
            raise OSError(f"the file system keeps its own modification time for {p}")


def swap_in(spark: SparkSession, new: str, target: str, keep_old_at: str) -> None:
    """Make the complete folder ``new`` the folder ``target``.

    An existing ``target`` is moved to ``keep_old_at`` (kept, not deleted), then
    ``new`` is moved into place; readers never see a half-written target.
    """
    if exists(spark, target):
        rename(spark, target, keep_old_at)
    rename(spark, new, target)


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file unless it already exists; returns whether it was written."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
