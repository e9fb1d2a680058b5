"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002) and anchor points."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staysift.errors import InvalidSettingsError
from staysift.frames import create_local_dataframe, materialize
from staysift.llm.components import connected_components
from staysift.llm.copies import replicate_by_quota
from staysift.llm.covering import CODE_BITS, PARITY_CHECKS, SYNDROME_BITS, ShardSearch
from staysift.llm.documents import annotate, document_key, unique_column_name
from staysift.session import get_parallelism

SEED = 42

# Each additional bit multiplies the anchors per fingerprint by about 20, reaching 10,417 at 3 bits.
MAX_DISTANCE = 3

# Add shard bits until at most this many distinct fingerprints have the same shard key. Each bit
# replicates fingerprints to more shards, so shards are kept as large as task memory allows.
SHARD_CAPACITY = 32_768

_SHINGLES_AT_ONCE = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * votes > n_shingles), "little", signed=True)


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively linked by a SimHash Hamming distance up to ``max_distance``.

    Returns one row per input row with ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the
    group's minimum ID), ``group_size`` and ``leads`` (true for the group's representative).

    Null and blank texts have fingerprint 0 and are matched normally. A row with a null ID is the
    representative only if all IDs in its group are null, in which case ``component_id`` is null.
    Ties on ID are broken by text hash, and duplicate rows get the same result. Empty input produces
    an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise InvalidSettingsError(
            f"shingles need a word, and the distance is 0 to {MAX_DISTANCE} bits"
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    # Salt the join key to avoid skew from large groups of duplicates.
    salt = F.pmod(F.xxhash64("key"), F.lit(get_parallelism(docs.sparkSession)))
    hashed = annotate(
        docs.select("doc_id", "text"), compute_fingerprints, "fingerprint bigint"
    )
    salted = materialize(
        hashed.select(document_key().alias("key"), "fingerprint").withColumn(
            "salt", salt
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnumbered"), "key")
    partial_aggs = salted.groupBy("fingerprint", "salt").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    distinct = materialize(salted.select("fingerprint").distinct())
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = materialize(
        partial_aggs.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").key.alias("leader"), F.sum("n").alias("group_size")
    )
    duplicate_groups = with_roots.join(
        materialize(groups.where("group_size > 1")), "root"
    )
    representative = F.coalesce("leader", "key")
    return salted.join(duplicate_groups, ["fingerprint", "salt"], "left").select(
        "key",
        "key.doc_id",
        "fingerprint",
        representative.doc_id.alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (representative == F.col("key")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one representative row per :func:`near_duplicate_groups` group, with all its columns."""
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    representatives = (
        groups.where("leads").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    copy_col = unique_column_name(docs, "copy")
    deduplicated = replicate_by_quota(
        docs, document_key(), representatives.withColumn("copies", F.lit(1)), copy_col
    )
    return deduplicated.drop(copy_col)


def find_near_duplicate_edges(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(high, low)`` edges connecting all fingerprints within ``max_distance`` bits.

    The input fingerprints should already be deduplicated and materialized.
    """
    search = ShardSearch(max_distance, _choose_shard_bits(distinct))
    fingerprint_col = F.col("fingerprint")
    syndrome = sum(
        F.bit_count(fingerprint_col.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(PARITY_CHECKS)
    )
    # The covering code alone bounds this table: at most 41,728 rows for 2 bits and 637,393 for 3.
    routes = create_local_dataframe(
        distinct.sparkSession, search.shard_flips(), "syndrome int, flip bigint"
    )
    shard = fingerprint_col.bitwiseAND(search.shard_mask).bitwiseXOR(F.col("flip"))
    replicated = distinct.withColumn("syndrome", syndrome).join(
        F.broadcast(routes), "syndrome"
    )

    def find_shard_edges(shard_rows: pa.Table) -> pa.Table:
        return search.links(shard_rows)

    shards = replicated.select(shard.alias("shard"), fingerprint_col).groupBy("shard")
    return shards.applyInArrow(find_shard_edges, "high bigint, low bigint")


def _choose_shard_bits(distinct: DataFrame) -> int:
    """Choose enough shard bits to give every core a shard and keep all shards within capacity."""
    bits = distinct.sparkSession.sparkContext.defaultParallelism.bit_length() + 1
    while True:
        shard_sizes = distinct.groupBy(
            F.col("fingerprint").bitwiseAND((1 << bits) - 1)
        ).count()
        max_size = shard_sizes.agg(F.max("count")).first()[0] or 0
        if max_size <= SHARD_CAPACITY or bits == CODE_BITS - SYNDROME_BITS:
            return bits
        bits = min(
            bits + (max_size // SHARD_CAPACITY).bit_length(), CODE_BITS - SYNDROME_BITS
        )
