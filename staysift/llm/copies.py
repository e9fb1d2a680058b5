"""Row replication that avoids skew by spreading heavily replicated rows across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.llm.documents import unique_column_name
from staysift.operators.joins import broadcast_if_small
from staysift.operators.ordering import top_n_per_group
from staysift.session import get_parallelism

# Maximum number of copies of a row generated per block.
BLOCK_ROWS = 10_000


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Large counts are split into blocks, which are repartitioned across all tasks. ``rows`` is read
    twice, so it should be materialized.
    """
    count = F.col(count_col)
    block_start = F.col(index_col)
    single_block = rows.where(count.between(1, BLOCK_ROWS)).withColumn(
        index_col, F.lit(0)
    )
    block_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(BLOCK_ROWS)))
    multi_block = rows.where(count > BLOCK_ROWS).withColumn(index_col, block_starts)
    blocks = single_block.union(
        multi_block.repartition(
            get_parallelism(rows.sparkSession), count_col, index_col
        )
    )
    block_end = F.least(block_start + BLOCK_ROWS, count) - 1
    return blocks.withColumn(index_col, F.explode(F.sequence(block_start, block_end)))


def replicate_by_quota(
    docs: DataFrame, key: Column, quotas: DataFrame, index_col: str
) -> DataFrame:
    """Replicate ``docs`` according to ``quotas``, numbering the copies from 0 in ``index_col``.

    ``quotas`` has one row per requested ``key``, with its input row count ``n_rows`` and the total
    ``copies`` to output. If several rows share a key, one representative is chosen
    deterministically. Unique texts are shuffled only if ``quotas`` is too large to broadcast.
    Nothing relies on that join's partitioning, so adaptive query execution can split a hot key.
    """
    join_key, n_rows, copies, copy_index = (
        unique_column_name(docs, name) for name in ("key", "n", "copies", "turn")
    )
    active_quotas = quotas.where("copies > 0").select("key", "n_rows", "copies")
    active_quotas = materialize(active_quotas.toDF(join_key, n_rows, copies))
    keyed_docs = docs.withColumn(join_key, key)

    unique_docs = keyed_docs.join(
        broadcast_if_small(active_quotas.where(F.col(n_rows) == 1)), join_key
    )
    replicated = unique_docs.withColumn(
        copy_index, F.explode(F.sequence(F.lit(0), F.col(copies) - 1))
    )
    duplicate_quotas = active_quotas.where(F.col(n_rows) > 1)
    if not duplicate_quotas.isEmpty():
        duplicates = materialize(
            keyed_docs.join(broadcast_if_small(duplicate_quotas), join_key)
        )
        duplicates = duplicates.withColumn(
            copy_index, F.xxhash64(F.to_json(F.struct("*")))
        )
        representatives = top_n_per_group(
            duplicates, [join_key], [copy_index], 1, copy_index
        )
        replicated = replicated.unionByName(
            repeat_rows(materialize(representatives), copies, copy_index)
        )
    numbered = replicated.withColumn(
        index_col, F.expr(f"int({copy_index} div {n_rows})")
    )
    return numbered.drop(join_key, n_rows, copies, copy_index)
