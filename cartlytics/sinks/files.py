"""File moves on the cluster's file system (local, HDFS or object store), through
the Hadoop FileSystem API that Spark itself uses. Only metadata passes through
the Spark driver here: paths, never file contents."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: A move is one request to the file system, so it mostly waits.
MOVES_AT_ONCE = 16


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Every file under ``folder`` (at any depth) whose name ends with ``suffix``."""
    fs, root = _fs_path(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        path = it.next().getPath().toString()
        if path.endswith(suffix):
            found.append(path)
    return found


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Every file that a glob ``pattern`` fits. Unlike :func:`list_files`, it asks for names only, not for details of each."""
    fs, found = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(found) or []]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly in ``folder``."""
    fs, root = _fs_path(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move one file, creating the target's folder."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def move_all(spark: SparkSession, moves: list[tuple[str, str]], folder: str) -> None:
    """Move many files, each to a target directly in ``folder``, several at a time."""
    fs, root = _fs_path(spark, folder)
    fs.mkdirs(root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def rename(pair: tuple[str, str]) -> None:
        if not fs.rename(path(pair[0]), path(pair[1])):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(rename, moves))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?"


def without_scheme(path: str) -> str:
    """A path without its URI scheme (``file:``, ``hdfs://``, ``s3a://``...)."""
    return re.sub(_SCHEME, "", path)


def relative_to(path: str, root: str) -> str:
    """``path`` relative to the folder ``root``, whatever URI form either uses."""
    plain, base = without_scheme(path), without_scheme(root).rstrip("/") + "/"
    return plain[len(base):] if plain.startswith(base) else plain.lstrip("/")


def archive(spark: SparkSession, paths: list[str], root: str, archive_dir: str) -> None:
    """Move files from under ``root`` to the same place under ``archive_dir``."""
    for path in paths:
        move(spark, path, f"{archive_dir.rstrip('/')}/{relative_to(path, root)}")
