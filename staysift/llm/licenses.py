"""License detection using n-gram matching and diagonal voting.

Each word n-gram in a text is joined by hash to its occurrences in the templates. A hit votes for
its *diagonal*, the text position minus the template position. An exact copy of a template puts all
its votes on one diagonal; each inserted or deleted word shifts later votes to an adjacent diagonal.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError, SizeLimitExceededError
from staysift.frames import create_local_dataframe, materialize
from staysift.llm.copies import repeat_rows
from staysift.llm.documents import document_key, text_or_empty
from staysift.llm.license_texts import TEMPLATES, LicenseTemplate

NGRAM_SIZE = 3
MAX_TEMPLATE_NGRAMS = 200_000

# Maximum gap, in words, between diagonals that are merged. Short templates use a smaller limit.
MAX_DRIFT = 8

# Matches runs of digits, lowercase letters and non-ASCII characters. Apply after lowercasing A-Z.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_CASE_MAPPING = (string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and verified ``matches``, sorted by position, for each row.

    Each match has word offsets ``start`` and ``end`` (exclusive), ``label``, ``base`` and
    ``similarity``: the number of words matched in template order, divided by the greater of the
    template length and the span length. Among overlapping matches only the best is retained, with
    ties broken by ascending label. Base matches are always retained.

    Null text is treated as empty and has no matches. Null and duplicate IDs are allowed, and
    duplicate rows get the same result. Empty input produces an empty result.
    """
    votes = _match_ngrams(docs, _build_template_ngrams(docs.sparkSession, templates))
    # Shuffle once by document key for all later steps; no group is larger than one document.
    diagonals = (
        votes.repartition("key")
        .groupBy(
            "key",
            "n_words",
            "template",
            (F.col("position") - F.col("at")).alias("diagonal"),
        )
        .agg(
            F.collect_set(F.struct("position", "at")).alias("hits"),
            F.count("*").alias("votes"),
        )
    )
    spans = _verify_bands(_merge_diagonals(diagonals))

    span_window = Window.partitionBy("key").orderBy("start", "end", "template")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn("apart", F.col("start") >= prev_max_end)
    overlap_groups = flagged_spans.withColumn(
        "passage", F.count_if("apart").over(span_window)
    )
    match_score = F.col("matched") * F.col("similarity")
    rank_window = Window.partitionBy("key", "passage").orderBy(
        match_score.desc_nulls_last(), "template.label", "start"
    )
    ranked = overlap_groups.withColumn("rank", F.row_number().over(rank_window))

    is_sentinel = F.col("template").isNull()
    is_retained = ~is_sentinel & (F.col("template.base") | (F.col("rank") == 1))
    match = F.struct("start", "end", "template.label", "template.base", "similarity")
    doc_matches = ranked.groupBy("key", "n_words").agg(
        F.sort_array(F.collect_list(F.when(is_retained, match))).alias("matches"),
        F.sum(F.when(is_sentinel, F.col("votes"))).alias("n_rows"),
    )
    replicated = repeat_rows(materialize(doc_matches), "n_rows", "row")
    return replicated.select("key.doc_id", "n_words", "matches")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = []
    for template_id, (label, text, min_similarity, is_base) in enumerate(templates):
        words = re.findall(_WORD, text.translate(str.maketrans(*_ASCII_CASE_MAPPING)))
        if len(words) < NGRAM_SIZE:
            raise InvalidSettingsError(
                f"the template '{text}' has fewer than {NGRAM_SIZE} words"
            )
        max_drift = min(MAX_DRIFT, int((1 - min_similarity) * len(words)))
        template = (template_id, label, is_base, len(words), max_drift, min_similarity)
        starts = range(len(words) - NGRAM_SIZE + 1)
        rows += [
            (template, start, " ".join(words[start : start + NGRAM_SIZE]))
            for start in starts
        ]
    if len(rows) > MAX_TEMPLATE_NGRAMS:
        raise SizeLimitExceededError(
            f"more than {MAX_TEMPLATE_NGRAMS:,} word positions in the licence templates"
        )
    fields = (
        "id: int, label: string, base: boolean, length: int, drift: int, least: double"
    )
    ngrams = create_local_dataframe(
        spark, rows, f"template struct<{fields}>, at int, wording string"
    )
    return ngrams.withColumn(
        "gram", F.xxhash64(*_ngram_at(F.split("wording", " "), F.lit(0)))
    )


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [F.get(words, start + offset) for offset in range(NGRAM_SIZE)]


def _match_ngrams(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return n-grams that match a template, plus one null-template sentinel per input row."""
    lowercase = F.translate(text_or_empty(), *_ASCII_CASE_MAPPING)
    tokens = docs.select(
        document_key().alias("key"),
        F.regexp_extract_all(lowercase, F.lit(_WORD), 0).alias("words"),
    )
    position = F.col("position")
    ngram = _ngram_at(F.col("words"), position)
    exploded = tokens.withColumn(
        "position", F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    )
    hashed = exploded.withColumn("gram", F.when(position >= 0, F.xxhash64(*ngram)))
    is_hit = F.col("wording").isNotNull() & (
        F.concat_ws(" ", *ngram) == F.col("wording")
    )
    return (
        hashed.join(F.broadcast(template_ngrams), "gram", "left")
        .where((position < 0) | is_hit)
        .select(
            "key",
            F.size("words").cast("bigint").alias("n_words"),
            "template",
            position,
            "at",
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("apart", gap > F.col("template.drift"))
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy("key", "n_words", "template", "band")
        .agg(
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.sum("votes").alias("votes"),
        )
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Chain hits that advance in both text and template, then filter bands by similarity."""

    def with_matched_count(hit: Column, matched_count: Column) -> Column:
        return hit.withField("matched", matched_count)

    def extend_chain(acc: Column, hit: Column) -> Column:
        new_words = F.least(
            hit.position - acc.position, hit["at"] - acc["at"], F.lit(NGRAM_SIZE)
        )
        return F.when(
            new_words > 0, with_matched_count(hit, acc.matched + new_words)
        ).otherwise(acc)

    first_hit = F.col("hits")[0]
    last_hit = F.aggregate(
        "hits", with_matched_count(first_hit, F.lit(NGRAM_SIZE)), extend_chain
    )
    start = first_hit.position
    end = F.col("position") + NGRAM_SIZE
    similarity = F.col("matched") / F.greatest("template.length", end - start)
    spans = bands.select("*", F.inline(F.array(last_hit))).withColumns(
        {"start": start, "end": end, "similarity": similarity}
    )
    return spans.where(
        F.col("template").isNull() | (F.col("similarity") >= F.col("template.least"))
    )
