"""Executor-side file decompression. Hadoop's built-in codecs do not support xz or zip."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".xz", ".zip")

_BATCH_BYTES = 4 << 20
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)


def unpacked_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each file's ``content`` into one row per line, with ``number`` and ``line``.

    Joining the lines with LF reconstructs the content. A corrupt file ends with a null line.
    """
    for batch in batches:
        for row_index, (file_name, content) in enumerate(
            zip(batch["file_name"], batch["content"])
        ):
            line_offset = 0
            for lines in _read_line_batches(file_name.as_py(), content.as_py()):
                metadata = batch.drop_columns("content").take(
                    np.full(len(lines), row_index)
                )
                numbered = metadata.append_column(
                    "number", pa.array(line_offset + np.arange(len(lines)))
                )
                yield numbered.append_column("line", pa.array(lines, pa.binary()))
                line_offset += len(lines)


def _read_line_batches(file_name: str, content: bytes) -> Iterator[list[bytes | None]]:
    partial_line = b""
    try:
        with _open_compressed(file_name.lower(), io.BytesIO(content)) as stream:
            while chunk := stream.read(_BATCH_BYTES):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                yield lines
        yield [partial_line]
    except _DECOMPRESSION_ERRORS:
        yield [None]


def _open_compressed(file_name: str, fileobj: BinaryIO) -> BinaryIO:
    if not file_name.endswith(".zip"):
        return {"gz": gzip, "bz2": bz2, "xz": lzma}[file_name.rpartition(".")[2]].open(
            fileobj
        )
    archive = zipfile.ZipFile(fileobj)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise zipfile.BadZipFile("the archive must hold exactly one file")
    return archive.open(members[0])
