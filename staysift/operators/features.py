"""Vocabulary fitting and TF-IDF feature extraction."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple
from functools import partial

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from staysift.functions import sparse
from staysift.functions.frequent import summarize
from staysift.functions.sparse import TermIndex, compute_tfidf
from staysift.functions.text import words
from staysift.model import MAX_TERMS, Analyzer, Vocabulary
from staysift.operators.ordering import top_n_by_count


def count_terms(documents: DataFrame, terms: Column) -> DataFrame:
    """Return one row per document and distinct term, adding ``term`` and ``occurrences``.

    Terms are counted by run-length encoding each document's sorted terms, which avoids a shuffle.
    """

    def find_run_ends(sorted_terms: Column) -> Column:
        ends = F.transform(
            sorted_terms,
            lambda t, i: F.when(~t.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return F.struct(
            sorted_terms.alias("_terms"), F.array_compact(ends).alias("_ends")
        )

    runs = documents.select(
        "*", F.inline(F.transform(F.array(F.sort_array(terms)), find_run_ends))
    )
    run_length = F.col("_end") - F.coalesce(
        F.get("_ends", F.col("_run") - 1), F.lit(-1)
    )
    return (
        runs.select("*", F.posexplode("_ends").alias("_run", "_end"))
        .withColumns(
            {"term": F.get("_terms", "_end"), "occurrences": run_length.cast("bigint")}
        )
        .drop("_terms", "_ends", "_run", "_end")
    )


def find_frequent_terms(
    documents: DataFrame, terms: Column, n_documents: int, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent terms, breaking ties by ascending term.

    ``total`` is the occurrence count, ``df`` the document frequency and ``idf`` the smoothed
    inverse document frequency. Both counts come from a single shuffle of partial aggregates.
    """
    sorted_terms = documents.select(F.sort_array(terms).alias("terms"))
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would tokenise again.
    occurrences = sorted_terms.select(
        "terms", F.posexplode_outer("terms").alias("position", "term")
    )
    is_first = ~F.col("term").eqNullSafe(F.get("terms", F.col("position") - 1))
    per_term = occurrences.where(F.col("term").isNotNull()).groupBy("term")
    counts = per_term.agg(F.count("*").alias("total"), F.count_if(is_first).alias("df"))
    top_terms = top_n_by_count(counts, "total", "term", limit)
    return top_terms.withColumn("idf", F.log((1 + n_documents) / (1 + F.col("df"))) + 1)


def with_term_index(top_terms: DataFrame) -> DataFrame:
    """Index the bounded output of :func:`find_frequent_terms` from 0 in code point order."""
    sorted_terms = top_terms.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("terms")
    )
    indexed = sorted_terms.select(F.posexplode("terms").alias("term_index", "entry"))
    return indexed.select("term_index", "entry.*")


def find_frequent_terms_approx(
    documents: DataFrame, terms: Column, limit: int, error: float = 1e-6
) -> DataFrame:
    """Approximate the ``limit`` most frequent terms without shuffling the long tail.

    Each task builds a Misra-Gries summary of ``1 / error`` counters, and the summaries are merged.
    ``total`` never overestimates, and underestimates by at most ``error`` times the occurrence
    count of all terms (Agarwal et al., "Mergeable summaries", 2012).
    """
    capacity = max(limit, math.ceil(1 / error))
    summaries = documents.select(terms.alias("terms")).mapInArrow(
        partial(summarize, capacity=capacity), "term string, total bigint"
    )
    totals = summaries.groupBy("term").agg(F.sum("total").alias("total"))
    return top_n_by_count(totals, "total", "term", limit)


def build_vocabulary(
    corpus: DataFrame, analyzer: Analyzer, n_documents: int, max_features: int
) -> Vocabulary:
    """Build a vocabulary from the ``text`` column of the corpus."""
    limit = min(max_features, MAX_TERMS + 1)
    top_terms = find_frequent_terms(corpus, analyzer.terms(), n_documents, limit)
    table = top_terms.select("term", "idf").toArrow().sort_by("term")
    return Vocabulary(analyzer, table["term"].combine_chunks(), table["idf"].to_numpy())


def tfidf_weights(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Return a text's in-vocabulary terms as an array of (term_index, occurrences, weight).

    Weights are occurrences times IDF, L2-normalised per text.
    """
    return_type = "array<struct<term_index: int, occurrences: bigint, weight: double>>"
    return map_tfidf_batches(vocabulary, text, return_type, sparse.as_entries)


def packed_tfidf_weights(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Pack TF-IDF weights into a few bytes per occurrence. See :func:`.sparse.as_packed`."""
    return_type = "struct<terms: binary, scale: double>"
    return map_tfidf_batches(
        vocabulary, text, return_type, sparse.as_packed, vocabulary.idf
    )


def count_known_occurrences(
    vocabulary: Vocabulary, text: Column | str = "text"
) -> Column:
    """Count the occurrences of in-vocabulary terms in a text."""
    return map_tfidf_batches(vocabulary, text, "bigint", sparse.as_known_counts)


def map_tfidf_batches(
    vocabulary: Vocabulary,
    text: Column | str,
    return_type: DataType | str,
    postprocess: Callable[..., pa.Array],
    *args,
) -> Column:
    """Compute TF-IDF per batch with the broadcast vocabulary, then apply ``postprocess``."""
    index = sparse.build_term_index(
        vocabulary.terms, vocabulary.idf, *astuple(vocabulary.analyzer)
    )
    broadcast_state = SparkContext.getOrCreate().broadcast((tuple(index), args))

    def tfidf(texts: pa.Array) -> pa.Array:
        index_fields, broadcast_args = broadcast_state.value
        return postprocess(
            compute_tfidf(TermIndex(*index_fields), texts), *broadcast_args
        )

    return F.arrow_udf(tfidf, return_type)(words(text))
