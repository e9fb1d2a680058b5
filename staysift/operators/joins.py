"""Joins that handle key skew and measure data size before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from staysift.frames import materialize, named
from staysift.functions.basics import total

MAX_BROADCAST_BYTES = 32 << 20
HOT_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words. The false positive rate stays below 12% for up to
# 25 million keys.
MAX_FILTER_WORDS = 2 << 20

_FIELD_BYTES = 8


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes from the lengths of its values."""
    return sum(
        _estimate_value_bytes(named(field.name), field.dataType)
        for field in rows.schema
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether the DataFrame fits within the broadcast limit. This triggers a scan."""
    return (
        materialized_df.agg(total(estimate_row_bytes(materialized_df))).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit, else leave it to shuffle."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with a ``lookup`` that has at most one row per join key.

    The lookup is broadcast if its measured size is within the limit. Otherwise only its rows for
    hot keys, which each account for over ``1 / HOT_KEYS`` of ``rows``, are broadcast, most frequent
    first up to the limit. The remaining keys use a shuffle join. This fallback scans ``rows`` three
    times, so keep it narrow.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how)

    key_counts = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_n")))
    frequent_keys = key_counts.where(
        F.col("_n") * HOT_KEYS > key_counts.agg(total("_n")).first()[0]
    )
    sizes = lookup.join(F.broadcast(frequent_keys), keys).select(
        *keys, estimate_row_bytes(lookup).alias("_size")
    )
    # An unpartitioned window is safe here: it has fewer than HOT_KEYS rows.
    cumulative_bytes = F.sum(
        F.coalesce("_size", estimate_row_bytes(frequent_keys))
    ).over(Window.orderBy(F.desc("_n")))
    candidates = frequent_keys.join(sizes, keys, "left").withColumn(
        "_size", cumulative_bytes
    )
    hot_keys = F.broadcast(
        materialize(
            candidates.where(F.col("_size") <= MAX_BROADCAST_BYTES).select(keys)
        )
    )
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_rows = rows.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
    return hot_rows.unionByName(
        rows.join(hot_keys, keys, "left_anti").join(lookup, keys, how)
    )


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: str, output: str
) -> DataFrame:
    """Flag rows whose key appears in ``keys_df``, with occasional false positives.

    Uses a broadcast Bloom filter of bounded size, so ``rows`` is never shuffled.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(MAX_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = mask.bitwiseAND(F.col("_bits")).eqNullSafe(mask)
    return probed.withColumn(output, might_contain).drop("_word", "_bits")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    payload_bytes = F.lit(0)
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            payload_bytes,
        )
    elif isinstance(kind, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_value_bytes(element, kind.elementType)
        )
        payload_bytes = F.aggregate(
            sizes, payload_bytes.cast("bigint"), lambda acc, size: acc + size
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        payload_bytes = _estimate_value_bytes(
            F.map_entries(value), ArrayType(entry_type)
        )
    return F.zeroifnull(payload_bytes).cast("bigint") + _FIELD_BYTES
