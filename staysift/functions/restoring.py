"""Restore archived files to a directory mounted on every executor."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(contents: Iterable[tuple[int | None, bytes]], folder: str) -> None:
    """Write each (id, content) pair as ``<id>.csv`` in partition-specific subdirectories.

    Duplicate ids go to separate subdirectories. Writes are atomic, and a retried task reuses the
    same paths, so retries do not create duplicate files.
    """
    task_context = TaskContext.get()
    id_counts = Counter()
    for file_id, content in contents:
        part_dir = Path(
            folder, f"part-{task_context.partitionId()}-{id_counts[file_id]}"
        )
        id_counts[file_id] += 1
        part_dir.mkdir(exist_ok=True)
        temp_path = part_dir / f".attempt-{task_context.taskAttemptId()}"
        temp_path.write_bytes(content)
        temp_path.replace(part_dir / f"{file_id}.csv")
