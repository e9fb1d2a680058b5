"""Readers for delivered CSV files.

Each file has ``file_id``, ``file_name``, ``dataset`` and ``path`` metadata columns. Files read
together form one dataset. The id is parsed from an ``<id>.csv`` file name or a ``file_id=<id>``
partition directory, if present. Compression is inferred from the file extension.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import partial
from os.path import splitext
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import create_local_dataframe, rebalance_scan
from staysift.functions.compression import COMPRESSED_EXTENSIONS, unpacked_lines
from staysift.functions.restoring import write_files
from staysift.session import session_defaults, get_parallelism
from staysift.sources import files
from staysift.sources.warehouse import LATE_FILE_OPTIONS

# Expected CSV header for deliveries of labelled reviews.
REVIEW_HEADER = ("deceptive", "hotel", "polarity", "source", "text")

CSV_EXTENSIONS = (".csv", *(f".csv{ext}" for ext in COMPRESSED_EXTENSIONS))

FILES_PER_BATCH = 20_000

_FILE_ID_PATTERN = r"(?<=/)-?\d+(?=\.csv(?:\.\w+)?$)|(?<=/file_id=)-?\d+(?=/[^/]*$)"
# Spark's readers treat matching files and directories as hidden and skip them.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes the session for reading many small files.

    Spark's defaults would create one task per small file.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": 256 << 10,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * get_parallelism(spark),
    }
    return session_defaults(spark, defaults)


def is_compressed(path: str) -> bool:
    return path.lower().endswith(COMPRESSED_EXTENSIONS)


def may_need_codec(path: str) -> bool:
    """Return whether the path has an unknown extension that may require a Hadoop codec."""
    return splitext(path)[1].lower() not in ("", ".csv", ".txt", *COMPRESSED_EXTENSIONS)


def read_small_files(
    spark: SparkSession, paths: Sequence[str], max_bytes: int, with_codecs: bool = True
) -> DataFrame:
    """Recursively read uncompressed files of up to ``max_bytes``, one ``csv_text`` row per file.

    Spark's text reader initializes the Hadoop codecs for every file, which takes longer than
    parsing a small one. If no file needs a codec, disable ``with_codecs`` to read the same bytes
    through the ``binaryFile`` source.
    """
    if with_codecs:
        contents = spark.read.text(
            list(paths), wholetext=True, recursiveFileLookup=True
        )
        text = F.col("value")
    else:
        contents = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        text = F.col("content").cast("string")
    small_files = contents.where(
        ~_is_compressed() & (F.col("_metadata.file_size") <= max_bytes)
    )
    return small_files.select(*_file_metadata_columns(), text.alias("csv_text"))


def read_large_files(
    spark: SparkSession, paths: Sequence[str], max_bytes: int
) -> DataFrame:
    """Read uncompressed files larger than ``max_bytes`` as one row per ``line``.

    Sort by ``split`` and ``number`` to restore line order. The reader does not report whether a
    file has a trailing newline, but that can be derived from its ``size``.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return lines.where(
        ~_is_compressed() & (F.col("_metadata.file_size") > max_bytes)
    ).select(
        *_file_metadata_columns(),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
    )


def read_compressed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read compressed files of any size as one row per ``line``. A null line marks a corrupt file.

    Each task holds a file's compressed bytes in memory (Spark limits these to 2 GB) and
    decompresses them incrementally.
    """
    binary_files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    compressed_files = binary_files.where(_is_compressed()).select(
        *_file_metadata_columns(), "content"
    )
    schema = (
        f"{compressed_files.drop('content').schema.toDDL()}, number bigint, line binary"
    )
    lines = compressed_files.mapInArrow(unpacked_lines, schema)
    return lines.withColumns({"split": F.lit(0), "line": F.col("line").cast("string")})


def find_skipped_files(
    spark: SparkSession, root: str, entries: Iterable[files.FileEntry]
) -> DataFrame | None:
    """Return the files that Spark's readers skip, or ``None`` if there are none.

    ``defect`` is either ``empty`` or ``hidden_name``. Hidden files without a CSV extension, such as
    markers and checksums, are not deliveries and are ignored.
    """
    skipped = []
    prefix_len = len(files.qualify_path(spark, root))
    for path, size in entries:
        if _HIDDEN_PATH_PATTERN.search(path[prefix_len:] or path[path.rindex("/") :]):
            if path.lower().endswith(CSV_EXTENSIONS):
                skipped.append((path, "hidden_name"))
        elif size == 0:
            skipped.append((path, "empty"))
    if not skipped:
        return None
    skipped_df = create_local_dataframe(spark, skipped, "path string, defect string")
    return skipped_df.select(*_file_metadata_columns("path"), "defect")


def stream_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of each new file.

    Files must be fully written before they are moved into the directory.
    """
    options = {**LATE_FILE_OPTIONS, "maxFilesPerTrigger": FILES_PER_BATCH}
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).options(**options)
    input_path = files.require_path(spark, folder, "folder of CSV files")
    return reader.load(input_path, recursiveFileLookup=True).select("path", "length")


def unpack_archive(archive: DataFrame, folder: str) -> str:
    """Restore archived deliveries (``file_id``, ``csv_text`` rows) as files in a new directory.

    Spark appends a line separator to each file; CRLF is used because it never changes the parsed
    records. Spark cannot write empty files, so those are created separately. On a mounted file
    system, tasks write the same bytes directly, because Spark's writer creates a directory and a
    checksum per file there and may spawn a process to set the permissions of each.
    """
    is_empty = F.col("csv_text") == ""
    if mount_path := files.get_mount_path(archive.sparkSession, folder):
        Path(mount_path).mkdir(parents=True)
        content = F.concat("csv_text", F.when(is_empty, "").otherwise("\r\n")).cast(
            "binary"
        )
        contents = archive.dropna(subset="csv_text").select(
            "file_id", content.alias("content")
        )
        rebalance_scan(contents).foreachPartition(
            partial(write_files, folder=mount_path)
        )
        return folder
    writer = rebalance_scan(
        archive.where(~is_empty).select("file_id", "csv_text")
    ).write
    # Nothing reads the directory until the job ends, so each task can commit its output directly.
    writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    writer.partitionBy("file_id").text(folder, lineSep="\r\n")
    for (file_id,) in archive.where(is_empty).select("file_id").toLocalIterator():
        files.create(archive.sparkSession, f"{folder}/{file_id}.csv")
    return folder


def _is_compressed() -> Column:
    extension_pattern = "|".join(map(re.escape, COMPRESSED_EXTENSIONS))
    return F.col("_metadata.file_name").rlike(f"(?i)({extension_pattern})$")


def _file_metadata_columns(path_col: str = "_metadata.file_path") -> list[Column]:
    return [
        F.regexp_substr(path_col, F.lit(_FILE_ID_PATTERN))
        .try_cast("bigint")
        .alias("file_id"),
        F.substring_index(path_col, "/", -1).alias("file_name"),
        F.lit("").alias("dataset"),
        F.col(path_col).alias("path"),
    ]
