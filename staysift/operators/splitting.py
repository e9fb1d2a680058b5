"""Deterministic stratified train/test splits with exact sizes that avoid shuffling the text.

Each row is hashed on the seed and its id, and the rows with the smallest hashes in each class form
the test set. Only the cutoff hash for each class needs to be computed.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import collect_at_most, create_local_dataframe, materialize, named
from staysift.session import get_parallelism
from staysift.settings import SplitSettings

TRAIN, TEST = "train", "test"
ROW_ID = "row_id"
MAX_STRATA = 100_000

_MIN_COPIES_PER_BLOCK = 1_000


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a deterministic ``row_id`` hashed from each row's values and its index among duplicates.

    Duplicates are aggregated to a count and then exploded again. Large groups are split into blocks
    and repartitioned across tasks to avoid skew.
    """
    data_cols = [named(name) for name in df.columns]
    n_copies = F.col("_copies")
    block_start = F.col("_first")
    block_size = F.col("_step")
    blocks = (
        df.groupBy(*data_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_step", F.greatest(F.ceil(F.sqrt(n_copies)), F.lit(_MIN_COPIES_PER_BLOCK))
        )
        .withColumn("_first", F.explode(F.sequence(F.lit(0), n_copies - 1, block_size)))
    )
    skewed_blocks = blocks.where(n_copies > block_size).repartition(
        get_parallelism(df.sparkSession), block_start, *data_cols
    )
    balanced_blocks = materialize(
        blocks.where(n_copies <= block_size).unionByName(skewed_blocks)
    )
    copy_indices = F.sequence(
        block_start, F.least(block_start + block_size, n_copies) - 1
    )
    indexed_df = balanced_blocks.select(
        *data_cols, F.explode(copy_indices).alias("_copy")
    )
    return indexed_df.select(F.xxhash64(*data_cols, "_copy").alias(ROW_ID), *data_cols)


def count_rows_per_class(corpus: DataFrame) -> dict[Hashable, int]:
    """Return the row count for each ``label``."""
    return dict(
        collect_at_most(corpus.groupBy("label").count(), MAX_STRATA, "distinct labels")
    )


def allocate_holdout_counts(
    class_counts: Mapping[Hashable, int], test_size: float
) -> dict[Hashable, int]:
    """Return the number of test rows for each class.

    Training rows are allocated proportionally using the largest remainder method, with ties going
    to the smaller label.
    """
    n_rows = sum(class_counts.values())
    n_test = math.ceil(test_size * n_rows)
    n_train = n_rows - n_test
    if len(class_counts) > 1 and (
        singletons := [label for label, size in class_counts.items() if size == 1]
    ):
        raise UnusableDataError(
            f"cannot stratify: the label {min(singletons)!r} has only one row"
        )
    if min(n_train, n_test) < max(len(class_counts), 1):
        raise UnusableDataError(
            f"cannot split {len(class_counts)} classes into {n_train} training and {n_test} test rows"
        )
    train_quotas = {
        label: divmod(size * n_train, n_rows) for label, size in class_counts.items()
    }
    n_unallocated = n_train - sum(quota for quota, _ in train_quotas.values())
    rounded_up = set(
        sorted(class_counts, key=lambda label: (-train_quotas[label][1], label))[
            :n_unallocated
        ]
    )
    return {
        label: size - train_quotas[label][0] - (label in rounded_up)
        for label, size in class_counts.items()
    }


def stratified_split(
    corpus: DataFrame,
    id_column: str,
    settings: SplitSettings = SplitSettings(),
    class_counts: Mapping[Hashable, int] | None = None,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) to a corpus with unique ids and a non-null ``label``.

    The result does not depend on row order or partitioning. A single label gives a plain random
    split. Pass ``class_counts`` from :func:`count_rows_per_class` to avoid recomputing them.
    """
    class_counts = (
        count_rows_per_class(corpus) if class_counts is None else class_counts
    )
    row_hash = F.xxhash64(F.lit(settings.random_state).cast("bigint"), named(id_column))
    cutoffs = _cuts(
        corpus,
        row_hash,
        class_counts,
        allocate_holdout_counts(class_counts, settings.test_size),
    )
    split_col = F.when(row_hash <= F.col("_cut"), TEST).otherwise(TRAIN)
    joined_df = corpus.join(
        _build_label_lookup(corpus, cutoffs, "_cut bigint"), "label", "left"
    )
    return joined_df.select(*map(named, corpus.columns), split_col.alias("split"))


def _cuts(
    corpus: DataFrame, row_hash: Column, class_counts: Mapping, quotas: Mapping
) -> list:
    """Return, for each class, the inclusive hash cutoff that selects exactly its quota of rows.

    Hashes are uniform, so the cutoff lies in a narrow range that is known in advance (Meng,
    "Scalable simple random sampling and stratified sampling", 2013). Rows below the range are just
    counted, and only those within it, about 20 times the square root of the quota, are sorted.
    """
    bounds = [
        (label, n, *_cutoff_bounds(n, class_counts[label]))
        for label, n in quotas.items()
        if n
    ]
    bounds_df = _build_label_lookup(
        corpus, bounds, "quota bigint, low bigint, high bigint"
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("label").orderBy("draw"))
    cutoffs = (
        corpus.select("label", row_hash.alias("draw"))
        .join(bounds_df, "label")
        .where(F.col("draw") <= F.col("high"))
        .groupBy("label", "quota", F.greatest("draw", "low").alias("draw"))
        .count()
        .withColumn("taken", cumulative_count)
        .where(F.col("taken") == F.col("quota"))
        .select("label", "draw")
        .collect()
    )
    if len(cutoffs) < len(bounds):
        raise UnusableDataError(
            "cannot split exactly: the ids of the corpus are not unique"
        )
    return cutoffs


def _cutoff_bounds(quota: int, class_size: int) -> tuple[int, int]:
    """Return lower and upper bounds on the hash cutoff, with failure probability below 1e-20."""
    margin = 10 * math.sqrt(quota) + 100
    low, high = (
        int((rank / class_size - 0.5) * 2**64)
        for rank in (quota - margin, quota + margin)
    )
    return max(low, -(2**63)), min(high, 2**63 - 1)


def _build_label_lookup(corpus: DataFrame, rows: list, value_schema: str) -> DataFrame:
    """Build a broadcast lookup table with one row per label (at most ``MAX_STRATA`` rows)."""
    label_type = corpus.schema["label"].dataType.simpleString()
    return F.broadcast(
        create_local_dataframe(
            corpus.sparkSession, rows, f"label {label_type}, {value_schema}"
        )
    )
