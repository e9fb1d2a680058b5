"""Rule-based quality filtering using text statistics and per-language reference distributions.

Normal prose in a given language has a stable distribution of character classes and common words.
All-caps text, symbol spam, keyword lists and heavy repetition each shift one of these histograms,
so the Jensen-Shannon distance detects them without a separate rule for each case.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.frames import collect_at_most
from staysift.llm.batches import (
    LETTERS,
    NOT_WHITESPACE,
    Tokens,
    changes,
    code_points,
    tokenize,
)
from staysift.llm.documents import annotate, aggregate_corpus_counts
from staysift.llm.language import MAX_LANGUAGES
from staysift.operators.ordering import top_n_per_group

SYMBOLS = b"#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "emphasis",
    "symbol",
)

_PROPORTION_BINS = 1_000
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, class_distance double, word_distance double, "
    "kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Filter thresholds. A distance check is skipped below its ``min_*_samples`` sample size."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    min_class_samples: int = 200
    max_word_distance: float = 0.25
    min_word_samples: int = 50


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's character class and word proportions. Uncommon words share the last bin."""

    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


def fit_references(
    docs: DataFrame, common_words: int = 20
) -> dict[str, ReferenceDistribution]:
    """Fit per-language reference distributions on the full text of all documents with a ``lang``.

    Each character class uses its median proportion across documents, which is robust to low-quality
    text. Words are lowercased letter sequences, with frequency ties broken lexicographically.
    Duplicate rows are all counted. Languages with no words are omitted.
    """
    labeled = docs.where(F.col("lang").isNotNull())
    lang = F.col("lang").cast("string")
    count_proportions = partial(_count_class_proportions, _build_char_class_table())
    medians = (
        aggregate_corpus_counts(
            labeled, count_proportions, "lang string, class int, share int", lang
        )
        .groupBy("lang", "class")
        .agg(F.percentile("share", 0.5, F.col("n")).alias("share"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("class", "share"))).share.alias(
                "shares"
            )
        )
    )
    # Each language's total word count is stored under a null word, so it always ranks first.
    counts = aggregate_corpus_counts(
        labeled, _count_words, "lang string, word string", lang
    )
    top_words = top_n_per_group(
        counts, ["lang"], [F.desc("n"), "word"], common_words + 1, "rank"
    )
    words_by_lang = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "n")))
    )

    references = {}
    rows = collect_at_most(
        medians.join(words_by_lang, "lang"), MAX_LANGUAGES, "languages"
    )
    for language, class_medians, (total, *word_entries) in sorted(rows):
        if word_entries:
            word_counts = [entry.n for entry in word_entries]
            references[language] = ReferenceDistribution(
                _normalize_counts(np.array(class_medians)),
                tuple(entry.word for entry in word_entries),
                _normalize_counts(np.array([*word_counts, total.n - sum(word_counts)])),
            )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: dict[str, ReferenceDistribution],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add count metrics, both distribution distances and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The metrics count words (``n_words``), characters in words
    (``word_chars``), characters in ``SYMBOLS`` (``n_symbols``), non-blank lines that duplicate an
    earlier line (``n_dup_lines``) and words covered by repeated trigrams (``n_repeat_words``).
    ``base_failed`` is true if the text has too few words or too much repetition.

    A document is kept if it passes the base rules and a combined distance check: each squared
    distance is divided by its squared threshold plus a sampling noise allowance, and the two ratios
    must sum to at most 1. Text is compared with the reference for its ``lang``, falling back to the
    nearest reference if ``lang`` is null or has none. A distance is null and contributes nothing if
    the sample is too small or there are no references. Null text is treated as empty and fails.
    Returns one row per input row.
    """
    class_table = _build_char_class_table()

    def evaluate_batch(texts: pa.Array, languages: pa.Array) -> list:
        counts = _base_counts(texts)
        n_words, n_repeats = counts[0], counts[-1]
        too_repetitive = 100 * n_repeats > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | too_repetitive
        distances, is_outlier = _compare_to_references(
            texts, languages, references, thresholds, class_table
        )
        distance_columns = [
            pa.array(values, mask=np.isnan(values)) for values in distances
        ]
        return [*counts, base_failed, *distance_columns, ~base_failed & ~is_outlier]

    return annotate(docs, evaluate_batch, _METRICS_SCHEMA, F.col("lang").cast("string"))


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of counts and the reference."""
    probs = _normalize_counts(counts)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _compare_to_references(
    texts: pa.Array,
    languages: pa.Array,
    references: dict[str, ReferenceDistribution],
    thresholds: QualityThresholds,
    class_table: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's class and word distances (NaN if skipped) and an outlier mask."""
    class_counts = _count_char_classes(class_table, texts)
    words = _tokenize_words(texts)
    word_rows = words.rows
    lang_ids = pc.index_in(
        languages, pa.array(list(references), pa.string())
    ).fill_null(-1)
    distances = np.full((2, len(texts)), np.nan)
    is_outlier = np.zeros(len(texts), bool)
    min_distance = np.full(len(texts), np.inf)
    sample_sizes = np.stack([class_counts.sum(axis=1), words.sizes])
    enough_samples = sample_sizes >= [
        [thresholds.min_class_samples],
        [thresholds.min_word_samples],
    ]

    for lang_id, reference in enumerate(references.values()):
        eligible = np.isin(lang_ids, [lang_id, -1])
        if not eligible.any():
            continue
        n_bins = len(reference.word_shares)
        flat_indices = (
            word_rows * n_bins + words.places_in(pa.array(reference.words))[words.ids]
        )
        word_counts = np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )
        class_distance = jensen_shannon(class_counts, reference.class_shares)
        candidate = np.stack(
            [class_distance, jensen_shannon(word_counts, reference.word_shares)]
        )
        # The expected divergence of n samples is about (n_bins - 1) / (8 n ln 2); allow twice that.
        # Characters within a word are correlated, so both histograms use the word count as n.
        degrees_of_freedom = [[len(CHARACTER_CLASSES) - 1], [n_bins - 1]]
        noise = degrees_of_freedom / (4 * np.log(2) * words.sizes.clip(min=1))
        tolerance = (
            np.square([[thresholds.max_class_distance], [thresholds.max_word_distance]])
            + noise
        )
        closer = eligible & (candidate.sum(axis=0) < min_distance)
        min_distance[closer] = candidate.sum(axis=0)[closer]
        distances[:, closer] = np.where(enough_samples, candidate, np.nan)[:, closer]
        is_outlier[closer] = (enough_samples * candidate**2 / tolerance).sum(axis=0)[
            closer
        ] > 1
    return distances, is_outlier


def _base_counts(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize(texts, NOT_WHITESPACE)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    word_chars = np.bincount(words.rows, lengths, len(texts)).astype(np.int64)
    n_symbols, n_dup_lines = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        n_dup_lines[row] = len(lines) - len(set(lines))
        n_symbols[row] = len(text) - len(text.translate(None, SYMBOLS))
    return [
        words.sizes,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    ]


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count words in repeated trigrams per text, pruning unique prefixes one word at a time."""
    rows = words.rows
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    group_ids = rows[starts]
    for offset in range(3):
        keys = group_ids * len(words.distinct) + words.ids[starts + offset]
        order = np.argsort(keys)
        is_group_start = changes(keys[order])
        is_repeated = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[order][is_repeated]
        group_ids = np.cumsum(is_group_start)[is_repeated]
    covered = np.zeros(len(rows), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(rows[covered], minlength=len(words.sizes))


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each 16-bit code point to a class. Higher code points, mostly emoji, count as symbols."""

    def classify_char(character: str) -> str:
        category = unicodedata.category(character)
        if character.isspace():
            return "space"
        if character in "!?¡¿":
            return "emphasis"
        if character in SYMBOLS.decode():
            return "symbol"
        if category == "Lu":
            return "upper"
        class_by_category = {
            "L": "lower",
            "M": "lower",
            "N": "digit",
            "P": "punctuation",
        }
        return class_by_category.get(category[0], "symbol")

    return np.array(
        [CHARACTER_CLASSES.index(classify_char(chr(code))) for code in range(1 << 16)],
        "u1",
    )


def _count_char_classes(class_table: np.ndarray, texts: pa.Array) -> np.ndarray:
    class_ids = (
        class_table.take(code_points(text), mode="clip") for text in texts.to_pylist()
    )
    return np.stack(
        [np.bincount(ids, minlength=len(CHARACTER_CLASSES)) for ids in class_ids]
    )


def _tokenize_words(texts: pa.Array) -> Tokens:
    tokens = tokenize(texts, LETTERS, lower=True)
    return tokens._replace(distinct=pc.utf8_lower(tokens.distinct))


def _count_class_proportions(
    class_table: np.ndarray, texts: pa.Array, languages: pa.Array
) -> list:
    counts = _count_char_classes(class_table, texts)
    rows, classes = np.nonzero(
        np.broadcast_to(counts.any(axis=1)[:, None], counts.shape)
    )
    bins = np.rint(_PROPORTION_BINS * _normalize_counts(counts)).astype(np.int32)
    return [
        languages.take(rows),
        classes,
        bins[rows, classes],
        np.ones(len(rows), np.int64),
    ]


def _count_words(texts: pa.Array, languages: pa.Array) -> list:
    words = _tokenize_words(texts)
    encoded_langs = languages.dictionary_encode()
    lang_ids, word_ids, counts = words.tally(encoded_langs.indices.to_numpy())
    totals = np.bincount(lang_ids, counts).astype(np.int64)
    return [
        encoded_langs.dictionary.take(np.append(lang_ids, np.arange(len(totals)))),
        pa.concat_arrays(
            [words.distinct.take(word_ids), pa.nulls(len(totals), pa.string())]
        ),
        np.append(counts, totals),
    ]
