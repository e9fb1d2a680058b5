"""Helpers for the Spark session and the shared directory that holds intermediate results."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from staysift.errors import InvalidSettingsError

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def build_session(app_name: str = "staysift") -> SparkSession:
    """Get or create the Spark session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise InvalidSettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="staysift-")
    if folder.startswith("file:") and not _is_local(spark):
        _warn_of_local_folder(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks.

    With dynamic allocation, a cluster may currently have few executors, so outside local mode the
    configured number of shuffle partitions is used as a lower bound.
    """
    default_parallelism = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return default_parallelism
    return max(default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply config defaults without overriding keys already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@cache
def _warn_of_local_folder(folder: str) -> None:
    log.warning(
        "spark.checkpoint.dir is %s; every executor must have that folder mounted",
        folder,
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
