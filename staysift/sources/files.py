"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staysift.errors import MissingInputError


class FileEntry(NamedTuple):
    """A file's fully qualified path and size in bytes."""

    path: str
    size: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path if it exists, otherwise raise ``MissingInputError``."""
    if not exists(spark, path):
        raise MissingInputError(f"no {what} at {path}")
    return path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Yield every file at or under the path, including empty and hidden files that Spark skips."""
    mount_path = get_mount_path(spark, path)
    if mount_path and os.path.isdir(mount_path):
        yield from _walk_mounted(mount_path)
        return
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                yield FileEntry(status.getPath().toString(), status.getLen())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as yielded by :func:`walk`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_mount_path(spark: SparkSession, path: str) -> str | None:
    """Return the local POSIX path, or ``None`` if the path is not on a mounted file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return (
        local_path
        if scheme == "file" and os.name == "posix" and not local_path.startswith("//")
        else None
    )


def create(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a small new file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under the path is added, removed or rewritten.

    Only paths, sizes and modification times are hashed, so file contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load(require_path(spark, path, "input"))
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return listing.agg(F.concat_ws(":", F.count("*"), digest)).first()[0]


def _walk_mounted(folder: str) -> Iterator[FileEntry]:
    """Walk a mounted directory without per-file JVM calls, omitting checksums as Hadoop does."""
    with os.scandir(folder) as entries:
        for entry in entries:
            is_checksum = entry.name.startswith(".") and entry.name.endswith(".crc")
            if entry.is_dir():
                yield from _walk_mounted(entry.path)
            elif entry.is_file() and not is_checksum:
                # An in-progress upload may be renamed while the directory is being listed.
                with suppress(FileNotFoundError):
                    yield FileEntry(f"file:{entry.path}", entry.stat().st_size)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
