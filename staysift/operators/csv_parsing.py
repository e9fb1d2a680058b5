"""Parse CSV files into rows of file metadata, ``defect``, ``header`` and ``records``.

A small file is parsed by the task that reads it and produces one row. A large file is parsed in
parallel, and its records are spread across multiple rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysift.frames import materialize, rebalance_scan
from staysift.functions.csv_text import (
    defect,
    ends_inside_quotes,
    extract_header,
    split_rows,
    max_field_count,
)
from staysift.operators.joins import join_lookup
from staysift.session import get_parallelism

MAX_WHOLE_FILE_BYTES = 16 << 20

# Prime, so that records with a fixed line count do not span every chunk boundary.
LINES_PER_PIECE = 997


def parse_files(small_files: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Parse files supplied either whole in ``csv_text`` or as one row per ``line``.

    Lines are grouped into files by ``path`` and ordered by ``split`` and ``number``. Joining them
    with LF reproduces the file, unless ``size`` is given, in which case any byte-order mark (BOM)
    and trailing LF have been stripped. A null line marks its file as ``unreadable``.
    """
    parsed_df = _parse_whole_files(small_files)
    if lines is None:
        return parsed_df
    return parsed_df.unionByName(_parse_lines(lines))


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse a table that has one row per file, with ``file_id`` and ``csv_text`` columns."""
    files = archive.withColumn("path", F.col("file_id"))
    is_small = F.octet_length("csv_text") <= MAX_WHOLE_FILE_BYTES
    lines = F.posexplode(F.split("csv_text", "\n")).alias("number", "line")
    large_file_lines = (
        files.where(~is_small)
        .select("*", F.lit(0).alias("split"), lines)
        .drop("csv_text")
    )
    return parse_files(
        rebalance_scan(files.where(is_small)),
        None if large_file_lines.isEmpty() else large_file_lines,
    )


def _parse_whole_files(files: DataFrame) -> DataFrame:
    content = F.col("csv_text")

    def build_document(rows: Column) -> Column:
        return F.struct(
            defect(
                ends_inside_quotes(content), extract_header(rows), max_field_count(rows)
            ).alias("defect"),
            extract_header(rows).alias("header"),
            F.slice(rows, 2, F.array_size(rows)).alias("records"),
        )

    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    document = F.inline(F.transform(F.array(split_rows(content)), build_document))
    return files.select("*", document).drop("csv_text")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Reassemble lines into complete records and parse them. Quoted fields may span lines.

    The file's header, and a defect found in any of its blocks, are propagated to all its blocks.
    """
    if "size" not in lines.columns:
        lines = lines.withColumn("size", F.lit(None).cast("bigint"))
    file_columns = [
        name
        for name in lines.columns
        if name not in ("size", "split", "number", "line")
    ]
    text = F.col("text")
    rows = F.col("rows")
    block = F.col("block")
    blocks = materialize(
        _reassemble_records(lines, file_columns).select(
            *file_columns,
            block,
            ends_inside_quotes(text).alias("is_open"),
            split_rows(text).alias("rows"),
        )
    )
    non_empty_block = F.when(F.size(rows) > 0, block)
    header = F.min_by(extract_header(rows), non_empty_block)
    file_defect = defect(F.bool_or("is_open"), header, F.max(max_field_count(rows)))
    summaries = blocks.groupBy("path").agg(
        F.when(F.bool_or(rows.isNull()), "unreadable")
        .otherwise(file_defect)
        .alias("defect"),
        header.alias("header"),
        F.min(non_empty_block).alias("header_block"),
    )
    first_record = F.when(block == F.col("header_block"), 2).otherwise(1)
    records = F.slice(rows, first_record, F.array_size(rows)).alias("records")
    return join_lookup(blocks, summaries, ["path"]).select(
        *file_columns, "defect", "header", records
    )


def _reassemble_records(lines: DataFrame, file: Sequence[str]) -> DataFrame:
    """Split files into chunks, merging any chunk that starts inside quotes into the previous one."""
    num_partitions = get_parallelism(lines.sparkSession)

    def aggregate_text(df: DataFrame, key: str, text: Column) -> DataFrame:
        # Parsing is expensive relative to input size, so fix the partition count to avoid coalescing.
        groups = df.repartition(num_partitions, "path", key).groupBy(*file, "size", key)
        return groups.agg(text.alias("text"))

    chunk_id = F.struct("split", F.expr(f"number div {LINES_PER_PIECE}"))
    may_have_bom = F.col("size").isNull() & (F.col("number") == 0)
    without_bom = F.regexp_replace("line", r"\A\x{FEFF}", "")
    line = F.when(may_have_bom, without_bom).otherwise(F.col("line"))
    chunked_lines = lines.withColumns({"piece": chunk_id, "line": line})
    chunks = materialize(
        aggregate_text(chunked_lines, "piece", _concat_ordered_lines("number", "line"))
    )
    assigned_chunks = join_lookup(
        chunks, _assign_chunks_to_blocks(chunks), ["path", "piece"]
    )
    line_ending = F.when(F.bool_and("has_line_break"), "\n").otherwise("")
    # The file's BOM is already stripped. The leading newline preserves any other U+FEFF.
    return aggregate_text(
        assigned_chunks,
        "block",
        F.concat(F.lit("\n"), _concat_ordered_lines("piece", "text"), line_ending),
    )


def _assign_chunks_to_blocks(chunks: DataFrame) -> DataFrame:
    """Set each chunk's ``block`` to the nearest chunk at or before it that starts outside quotes.

    Each chunk is evaluated from both initial quote states. If the final state is the same for both,
    the chunk resets the state; otherwise it preserves or toggles it. The state after a chunk is
    therefore the parity of the number of chunks that end inside quotes when started outside,
    counting from the last reset. Only these two flags and a length per chunk go through the window.

    ``has_line_break`` indicates whether a line break follows the chunk in the file.
    """
    text = F.col("text")
    ends_open = F.col("ends_open")
    flags = chunks.select(
        "path",
        "piece",
        "size",
        (F.octet_length(text) + 1).alias("length"),
        ends_inside_quotes(text).cast("int").alias("ends_open"),
        ends_inside_quotes(text, starts_inside=True).cast("int").alias("stays_open"),
    )
    window = Window.partitionBy("path").orderBy("piece")
    reset_offset = F.when(ends_open == F.col("stays_open"), F.col("n_open") - ends_open)
    inside_after = (
        F.col("n_open") - F.zeroifnull(F.max(reset_offset).over(window))
    ) % 2 == 1
    starts_outside = ~F.col("inside_before").eqNullSafe(True)
    block = F.max(F.when(starts_outside, F.col("piece"))).over(window)
    # With a trailing newline, the total length equals the file size, less 3 bytes if it had a BOM.
    has_trailing_newline = (
        (F.col("size") - F.sum("length").over(window)).isin(0, 3).eqNullSafe(True)
    )
    has_line_break = F.lead("piece").over(window).isNotNull() | has_trailing_newline
    return (
        flags.withColumns(
            {"n_open": F.sum(ends_open).over(window), "has_line_break": has_line_break}
        )
        .withColumn("inside_after", inside_after)
        .withColumn("inside_before", F.lag("inside_after").over(window))
        .select("path", "piece", "has_line_break", block.alias("block"))
    )


def _concat_ordered_lines(order_column: str, text_column: str) -> Column:
    """Aggregate texts in order into a newline-separated string, or null if any text is null."""
    sorted_lines = F.sort_array(F.collect_list(F.struct(order_column, text_column)))[
        text_column
    ]
    return F.when(
        F.count(text_column) == F.count("*"), F.array_join(sorted_lines, "\n")
    )
