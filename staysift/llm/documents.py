"""What all operators assume about a table of documents, and how they attach their results.

A document is a row with ``doc_id`` (a 64-bit integer) and ``text``. Either may be null, and ids may
repeat. Rows that agree in both are the same document, delivered more than once. An operator that
adds columns keeps all others, except that a result replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staysift.frames import named
from staysift.llm.batches import chunk_texts

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A task adds up its counts whenever it holds this many rows of them.
COMBINE_ROWS = 400_000


def document_key() -> Column:
    """What identifies a document. Unlike its parts it is never null, so it joins to itself."""
    # With the type that it has after being stored, joins need no cast and can share a shuffle.
    stored_type = "struct<doc_id: bigint, digest: bigint>"
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(stored_type)


def text_or_empty() -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """The text as tasks receive it: UTF-8 bytes, with U+FFFD for any that are malformed."""
    return F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def unique_column_name(docs: DataFrame, name: str) -> str:
    """A name for a working column that none of the table's columns has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def join_results(
    docs: DataFrame, findings: DataFrame, key: Column | None = None
) -> DataFrame:
    """Add the columns of ``findings``, which has at most one row per ``key``; null without one."""
    link = unique_column_name(docs, "key")
    keyed = docs.withColumn(link, document_key() if key is None else key)
    replaced = [column for column in findings.columns if column != "key"]
    joined = keyed.drop(*replaced).join(
        findings.withColumnRenamed("key", link), link, "left"
    )
    return joined.drop(link)


def filter_by_result(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """The rows whose results from an operator on ``text`` meet a condition, as they were."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return operator(packed).where(condition).select("row.*")


def annotate(
    docs: DataFrame, measure: Callable[..., Sequence], schema: str, *more: Column | str
) -> DataFrame:
    """Add the columns of ``schema``, inside the scan and without a shuffle.

    ``measure`` gets a bounded run of texts and the matching values of the ``more`` columns, as
    Arrow arrays, and returns one sequence per new column.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def measure_texts(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(arrow_fields))]
        for rows in chunk_texts(columns[0]):
            values = measure(*(column[rows] for column in columns))
            arrays = [
                pa.array(each, field.type) for each, field in zip(values, arrow_fields)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(parts)

    results = F.arrow_udf(measure_texts, fields)(text_bytes(), *more)
    kept = [
        named(column) for column in docs.columns if column.lower() not in fields.names
    ]
    # Behind a generator, a filter on a result cannot make Catalyst call the function twice.
    return docs.select(*kept, F.inline_outer(F.array(results)))


def aggregate_corpus_counts(
    docs: DataFrame, count: Callable[..., Sequence], keys: str, *more: Column | str
) -> DataFrame:
    """Counts over all documents: the columns of the schema ``keys``, and ``n``.

    ``count`` is called like ``measure`` in :func:`annotate`, and returns keys and counts. Each task
    adds its counts up before the shuffle, so a frequent key costs no more than a rare one.
    """
    fields = StructType.fromDDL(f"{keys}, n bigint")
    schema = pa.schema(to_arrow_type(fields))
    names = fields.names[:-1]

    def combined(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(names, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table(
            sums.select([*names, "n_sum"]).columns, schema=schema
        ).to_batches()

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for rows in chunk_texts(batch[0]):
                held.append(pa.table(list(count(*batch[rows].columns)), schema=schema))
                if sum(map(len, held)) >= COMBINE_ROWS:
                    yield from combined(held)
                    held = []
        if held:
            yield from combined(held)

    partial = docs.select(text_bytes(), *more).mapInArrow(count_texts, fields)
    return partial.groupBy(*names).agg(F.sum("n").alias("n"))
