"""Exact substring deduplication with a depth-limited suffix sort (based on Lee et al., 2022).

Suffixes are MSD radix sorted only up to the minimum duplicate length, so the remaining ties are
exactly the duplicate windows. The first digit is a window's anchor, or minimizer (see
:mod:`staysift.llm.suffixes`), and that pass is implemented with Spark shuffles:

1. Shuffle anchors without their text, and prune windows whose anchor occurs only once.
2. Partition the remaining window runs and their bytes by anchor. Hot buckets are split on a second
   digit, the bytes around the anchor, so frequent passages do not cause partition skew.
3. Run the remaining passes on the raw bytes within each task, and remove all but the first
   occurrence of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staysift.errors import InvalidSettingsError
from staysift.frames import materialize
from staysift.llm.batches import (
    sizes_to_offsets,
    changes,
    flatten_texts,
    unflatten_texts,
    chunk_texts,
    ranges,
)
from staysift.llm.documents import annotate, document_key, text_bytes
from staysift.llm.suffixes import (
    WindowRuns,
    anchor_length,
    find_anchored_runs,
    is_first_occurrence,
)
from staysift.operators.joins import join_lookup

# Skew tiers as (occurrence threshold, max windows per segment). Above a threshold, an anchor's runs
# are split and partitioned by the bytes their windows share (the whole window if there is one).
CROWDING = ((1_000, 8), (500_000, 1))

_PIECE_BYTES = 4 << 20
_RUNS_AT_ONCE = 100_000

_ANCHORS = pa.schema({"anchor": pa.int64(), "digest": pa.int64(), "seen": pa.int32()})
_REPEATS = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "first": pa.int32(),
        "count": pa.int32(),
    }
)
_RUNS = pa.schema(
    [
        *_REPEATS,
        ("core_at", pa.int32()),
        ("core_length", pa.int32()),
        ("bytes", pa.binary()),
    ]
)


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document ID, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. Returns one row per input row with
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as (start, exclusive end), and the
    ``kept`` bytes. A span boundary may split a multi-byte character.

    Null text is treated as empty. Null IDs sort first, and different texts with the same ID are
    ordered by hash. Duplicate rows are treated as one document and get the same result. Empty input
    produces an empty result.
    """
    if min_bytes < 1:
        raise InvalidSettingsError(f"min_bytes must be positive, not {min_bytes}")
    texts = docs.select(document_key().alias("key"), text_bytes())
    # Sort only the earliest copy of each text, since every window in a later copy is a duplicate.
    by_content = texts.select(
        "key", F.unhex(F.sha2("text", 256)).alias("content")
    ).groupBy("content")
    originals = materialize(by_content.agg(F.min("key").alias("key")).select("key"))

    shared = _find_shared_anchors(texts, min_bytes)
    doc_anchors = originals.join(shared, F.col("key.digest") == shared.digest).select(
        "key", "anchors"
    )
    candidates = texts.join(doc_anchors, "key").dropDuplicates(["key"])
    runs = candidates.select("key.*", "text", "anchors").mapInArrow(
        partial(_candidate_runs, min_bytes), from_arrow_schema(_RUNS)
    )
    core = F.substring("bytes", F.col("core_at") + 1, F.col("core_length"))
    bucket = F.when(F.col("bytes").isNull(), F.col("digest")).otherwise(
        F.xxhash64(core)
    )
    repeats = (
        runs.withColumn("bucket", bucket)
        .drop("core_length")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "digest", "first")
        .mapInArrow(
            partial(_find_repeats_by_bucket, min_bytes), from_arrow_schema(_REPEATS)
        )
        .select(
            F.struct("doc_id", "digest").alias("key"),
            F.struct("first", "count").alias("run"),
        )
    )
    repeats_by_doc = repeats.unionByName(originals, allowMissingColumns=True).groupBy(
        "key"
    )
    # Both joins partition the same columns of texts by the same key, so Spark reuses the shuffle.
    joined = texts.join(
        repeats_by_doc.agg(F.collect_list("run").alias("runs")), "key", "left"
    )
    n_bytes = F.length("text")
    full_text_run = F.struct(
        F.lit(0).alias("first"), (n_bytes - min_bytes + 1).alias("count")
    )
    repeat_runs = F.coalesce(
        "runs", F.filter(F.array(full_text_run), lambda run: run["count"] > 0)
    )
    result_schema = "spans array<struct<start: bigint, end: bigint>>, kept binary"
    return annotate(
        joined, partial(_cut, min_bytes), result_schema, repeat_runs
    ).select("key.doc_id", n_bytes.cast("bigint").alias("n_bytes"), "spans", "kept")


def _find_shared_anchors(texts: DataFrame, depth: int) -> DataFrame:
    """Return the non-unique ``anchors`` and their segment widths for each text ``digest``."""
    # Sort so that a retried task produces the same chunks and partitions its rows the same way.
    ordered = texts.select("key.digest", "text").sortWithinPartitions("digest")
    anchors = ordered.mapInArrow(
        partial(_list_anchors, depth), from_arrow_schema(_ANCHORS)
    )
    # Only the row holding each chunk's count is partitioned by anchor alone; the rest are salted.
    chunk_count = F.col("seen")
    anchor_window = Window.partitionBy(
        "anchor", F.when(chunk_count == 0, F.col("digest") % 4_096)
    )
    in_single_text = F.min("digest").over(anchor_window) == F.max("digest").over(
        anchor_window
    )
    anchor_counts = anchors.select(
        "anchor",
        "digest",
        F.sum(chunk_count).over(anchor_window).alias("total"),
        (in_single_text & (F.max(chunk_count).over(anchor_window) == 1)).alias("alone"),
    )
    shared = materialize(anchor_counts.where(~F.col("alone")).drop("alone"))

    width = F.lit(None)
    for threshold, max_windows in CROWDING:
        width = F.when(F.col("total") > threshold, max_windows).otherwise(width)
    hot_anchors = shared.select("anchor", width.alias("width")).dropna().distinct()
    entry = F.struct("anchor", F.coalesce("width", F.lit(depth)).alias("width"))
    with_widths = join_lookup(shared, hot_anchors, ["anchor"], "left")
    return with_widths.groupBy("digest").agg(F.collect_set(entry).alias("anchors"))


def _list_anchors(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (anchor, text). An anchor's first row holds its count for the chunk."""
    for batch in batches:
        for rows in chunk_texts(batch["text"], _PIECE_BYTES):
            piece = batch[rows]
            piece = piece.take(pc.index_in(piece["text"].unique(), piece["text"]))
            data, offsets = flatten_texts(piece["text"])
            runs = find_anchored_runs(data, offsets, depth)
            order = np.argsort(runs.anchor, kind="stable")
            anchor = runs.anchor[order]
            text_idx = _text_index_at(offsets, runs.first)[order]
            group_starts = np.flatnonzero(changes(anchor))
            counts = np.zeros(len(anchor), np.int32)
            counts[group_starts] = np.diff(group_starts, append=len(anchor))
            is_new_pair = changes(anchor, text_idx)
            digests = piece["digest"].take(text_idx[is_new_pair])
            yield pa.record_batch(
                [anchor[is_new_pair], digests, counts[is_new_pair]], _ANCHORS
            )


def _candidate_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs with shared anchors, omitting the bytes of duplicates found within a chunk."""
    for batch in batches:
        for rows in chunk_texts(batch["text"], _PIECE_BYTES):
            sort_keys = [("doc_id", "ascending"), ("digest", "ascending")]
            piece = batch[rows].sort_by(sort_keys, null_placement="at_start")
            runs = find_anchored_runs(*flatten_texts(piece["text"]), depth)
            anchors, widths = piece["anchors"].flatten().flatten()
            width = (
                widths.take(pc.index_in(runs.anchor, anchors)).fill_null(0).to_numpy()
            )
            shared_idx = np.flatnonzero(width)
            for start in range(0, len(shared_idx), _RUNS_AT_ONCE):
                idx = shared_idx[start : start + _RUNS_AT_ONCE]
                yield from _combine_local_runs(
                    depth, piece, WindowRuns(*(col[idx] for col in runs)), width[idx]
                )


def _combine_local_runs(
    depth: int, piece: pa.RecordBatch, runs: WindowRuns, width: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split runs into segments by window-to-anchor distance, and deduplicate before the shuffle.

    Identical windows have the same distance, so their segments have the same *core*: the bytes
    covered by every window in the segment's distance range.
    """
    max_dist = runs.anchor_at - runs.first
    min_dist = max_dist - runs.count + 1
    run_idx, segment_idx = ranges(
        min_dist // width, max_dist // width - min_dist // width + 1
    )
    low = segment_idx * width[run_idx]
    high = np.minimum(low + width[run_idx] - 1, depth - anchor_length(depth))
    seg_max = np.minimum(high, max_dist[run_idx])
    seg_min = np.maximum(low, min_dist[run_idx])
    first, count = runs.anchor_at[run_idx] - seg_max, seg_max - seg_min + 1
    segments = np.stack(
        [first, count, seg_max - low, depth - (high - low), runs.anchor[run_idx]]
    )
    first, count, core_at, core_length, anchor = segments[:, np.argsort(first)]

    data, offsets = flatten_texts(piece["text"])
    text_idx = _text_index_at(offsets, first)
    length = count + depth - 1
    top_digit = np.unique(anchor, return_inverse=True)[1] * (depth + 1) + count
    is_first = is_first_occurrence(data, first, length, top_digit)
    start = first - offsets[text_idx]

    repeats = _to_repeat_ranges(
        piece, text_idx[~is_first], start[~is_first], count[~is_first]
    )
    null_cols = [
        pa.nulls(len(repeats), field.type) for field in list(_RUNS)[len(_REPEATS) :]
    ]
    yield pa.record_batch([*repeats.columns, *null_cols], _RUNS)
    key_cols = piece.select(["doc_id", "digest"]).take(text_idx[is_first]).columns
    range_cols = [col[is_first] for col in (start, count, core_at, core_length)]
    yield pa.record_batch(
        [
            *key_cols,
            *range_cols,
            _extract_byte_slices(data, first[is_first], length[is_first]),
        ],
        _RUNS,
    )


def _find_repeats_by_bucket(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate windows from runs sorted by bucket and corpus position.

    Only the last bucket's deduplicated runs are carried over to the next batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        is_known_repeat = batch["bytes"].is_null()
        yield batch.filter(is_known_repeat).select(_REPEATS.names).cast(_REPEATS)
        pending.append(batch.filter(pc.invert(is_known_repeat)))
        if sum(map(len, pending)) >= 2 * len(pending[0]):
            repeats, carryover = _find_repeats_in_runs(
                depth, pa.concat_batches(pending)
            )
            yield repeats
            pending = [carryover]
    if pending:
        yield _find_repeats_in_runs(depth, pa.concat_batches(pending))[0]


def _find_repeats_in_runs(
    depth: int, runs: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    data, offsets = flatten_texts(runs["bytes"])
    first, count, core_at = (
        runs[name].to_numpy() for name in ("first", "count", "core_at")
    )
    bucket = np.cumsum(changes(runs["bucket"].to_numpy()))
    # Most duplicates are entire runs, so one run-level sort resolves all their windows at once.
    is_first = is_first_occurrence(
        data, offsets[:-1], np.diff(offsets), bucket * (depth + 1) + count
    )
    distinct_idx = np.flatnonzero(is_first)
    duplicate_idx = np.flatnonzero(~is_first)

    bucket_sizes = np.bincount(bucket[distinct_idx])
    candidates = distinct_idx[bucket_sizes[bucket[distinct_idx]] > 1]
    candidate_idx, window_offset = ranges(
        np.zeros(len(candidates), np.int64), count[candidates]
    )
    run_idx = candidates[candidate_idx]
    top_digit = bucket[run_idx] * depth + core_at[run_idx] - window_offset
    is_repeat = ~is_first_occurrence(
        data, offsets[run_idx] + window_offset, depth, top_digit
    )

    repeats = _to_repeat_ranges(
        runs,
        np.append(duplicate_idx, run_idx[is_repeat]),
        np.append(first[duplicate_idx], (first[run_idx] + window_offset)[is_repeat]),
        np.append(count[duplicate_idx], np.ones(is_repeat.sum(), np.int32)),
    )
    return repeats, runs.take(distinct_idx[bucket[distinct_idx] == bucket[-1:]])


def _to_repeat_ranges(
    batch: pa.RecordBatch, row_idx: np.ndarray, first: np.ndarray, count: np.ndarray
) -> pa.RecordBatch:
    """Build window ranges for the documents at the given rows, merging adjacent ranges."""
    count_offsets = sizes_to_offsets(count)
    group_starts = np.flatnonzero(changes(row_idx, first - count_offsets[:-1]))
    key_cols = batch.select(["doc_id", "digest"]).take(row_idx[group_starts]).columns
    merged_counts = np.diff(count_offsets[group_starts], append=count_offsets[-1])
    return pa.record_batch([*key_cols, first[group_starts], merged_counts], _REPEATS)


def _cut(depth: int, texts: pa.Array, repeats: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, offsets = flatten_texts(texts)
    first, count = (col.to_numpy() for col in repeats.flatten().flatten())
    starts = np.repeat(offsets[:-1], repeats.value_lengths()) + first
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + count + depth - 1)[order]
    )
    text_idx = _text_index_at(offsets, starts)
    is_start = changes(text_idx)
    is_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    text_idx = text_idx[is_start]

    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    deduplicated = unflatten_texts(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans), deduplicated


def _text_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_len = lengths.max()
    padded = np.append(data, np.zeros(max_len, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(padded, max_len)[starts]
    return unflatten_texts(
        rows[np.arange(max_len) < lengths[:, None]], sizes_to_offsets(lengths)
    )
