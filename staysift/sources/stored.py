"""Versioned outputs with atomic overwrite, append and upsert.

Overwriting a Parquet directory in place deletes the old data before the new data exists. Instead,
each write goes to its own directory and becomes visible when an empty commit marker is created
under ``_commits``. Nothing is deleted, so an interrupted job leaves the previous version readable.
Only one application may write to an output at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staysift.errors import MissingInputError, UnusableDataError
from staysift.sources import files
from staysift.sources.key_ranges import RANGE_ROWS, KeyRangeTable

FULL, CHANGES = "full", "changes"

# Commit markers are stored in nested directories of this many entries, so finding the latest
# takes only a few listings.
_FAN_OUT = 32

_commit_lock = threading.Lock()


@dataclass(frozen=True)
class Version:
    """A committed write. ``tag`` identifies what produced it, such as a micro-batch."""

    number: int
    kind: str
    folder: str
    tag: str


class VersionedFolder:
    """A directory whose contents are defined by its committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def history(self, commit_dir: str = "_commits") -> Iterator[Version]:
        """Yield committed versions, newest first. Older commit directories are listed lazily."""
        for name in reversed(files.names_in(self.spark, f"{self.path}/{commit_dir}")):
            if name.startswith("from"):
                yield from self.history(f"{commit_dir}/{name}")
            else:
                number, kind, folder, tag = name.split("-", 3)
                yield Version(int(number), kind, f"{self.path}/{folder}", tag)

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def ends_with(self, tag: str) -> bool:
        """Return whether the latest commit has this tag, so a rerun can skip the write."""
        latest = self.latest()
        return latest is not None and latest.tag == tag

    def current(self) -> list[str]:
        """Return the current snapshot's directories: the latest full version and later changes."""
        folders = []
        for version in self.history():
            folders.append(version.folder)
            if version.kind == FULL:
                break
        return folders

    def superseded(self) -> list[str]:
        """Return version directories not in the current snapshot, for a retention job to expire."""
        versions = list(self.history())
        current_folders = set(self.current())
        return [
            version.folder
            for version in versions
            if version.folder not in current_folders
        ]

    @contextmanager
    def new_version(self, kind: str = FULL, tag: str = "") -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block succeeds."""
        write_id = uuid.uuid4().hex
        yield f"{self.path}/{write_id}"
        with _commit_lock:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
            commit_dir = "/".join(
                f"from{number - number % _FAN_OUT**level:010d}" for level in (3, 2, 1)
            )
            marker = f"{number:010d}-{kind}-{write_id}-{tag}"
            files.create(self.spark, f"{self.path}/_commits/{commit_dir}/{marker}")


class StoredTable(VersionedFolder):
    """A Parquet table that supports either overwrite and append, or upsert by ``keys``.

    A write is skipped if its ``tag`` matches the latest commit's. This gives exactly-once semantics
    when a micro-batch or stage is retried after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        range_rows: int = RANGE_ROWS,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.range_rows = range_rows

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), tag: str = ""
    ) -> None:
        """Overwrite the table with the given rows."""
        self._write(rows, FULL, tag, partition_by)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append the given rows to the table."""
        self._write(rows, CHANGES, tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert or replace one row per key, touching only the affected key ranges."""
        latest = self.latest()
        if tag and latest and latest.tag == tag:
            return
        initial_layout = {"schema": rows.schema.jsonValue(), "keys": self.keys}
        layout = self._layout(latest) if latest else initial_layout
        with self.new_version(CHANGES, tag) as folder:
            layout |= KeyRangeTable(self.spark, self.path, **layout).add(
                rows, folder, self.range_rows
            )
            files.create(self.spark, f"{folder}/_layout.json", json.dumps(layout))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result.

        ``only`` filters the read to the key values it contains, and may use a subset of the key
        columns. If it includes the first key, files in other key ranges are pruned.
        """
        layout = self._layout(self.latest())
        if layout["keys"]:
            return KeyRangeTable(self.spark, self.path, **layout).read(only)
        reader = self.spark.read.schema(StructType.fromJson(layout["schema"]))
        return reader.parquet(*self.current())

    def current(self) -> list[str]:
        latest = self.latest()
        if latest is None or not (layout := self._layout(latest))["keys"]:
            return super().current()
        return sorted(
            {latest.folder, *KeyRangeTable(self.spark, self.path, **layout).folders()}
        )

    def _layout(self, version: Version | None) -> dict:
        if version is None:
            raise MissingInputError(f"no stored table at {self.path}")
        layout = json.loads(
            files.read_text(self.spark, f"{version.folder}/_layout.json")
        )
        if layout["keys"] and "ranges" not in layout:
            raise UnusableDataError(
                f"{self.path} was upserted by version 0.1; load it into a new folder"
            )
        return layout

    def _write(
        self, rows: DataFrame, kind: str, tag: str, partition_by: Sequence[str] = ()
    ) -> None:
        if tag and self.ends_with(tag):
            return
        layout = {"schema": rows.schema.jsonValue(), "keys": []}
        with self.new_version(kind, tag) as folder:
            rows.write.partitionBy(*partition_by).parquet(folder)
            files.create(self.spark, f"{folder}/_layout.json", json.dumps(layout))
