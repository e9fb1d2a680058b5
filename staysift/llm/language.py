"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to four. Each text is assigned
the language whose profile has the smallest out-of-place distance to the text's top n-grams.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.frames import collect_at_most
from staysift.llm.batches import code_points
from staysift.llm.documents import annotate, aggregate_corpus_counts
from staysift.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_PROFILE_SIZE = 1_000

# Each n-gram is packed into a 64-bit integer, using 16 bits per character.
_MAX_NGRAM_LENGTH = 4
_WORD_SEPARATOR = ord(" ")
# Letters above U+FFFF are hashed into the surrogate range, which never occurs in valid text.
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-grams in descending frequency order, truncated to ``size`` entries."""

    grams: dict[str, list[int]]
    size: int


def fit_profiles(docs: DataFrame, size: int = MAX_PROFILE_SIZE) -> LanguageProfiles:
    """Build a top n-gram profile per language from the full text of rows with a non-null ``lang``.

    Duplicate rows are counted each time, and ties are broken by the n-gram's encoded value. The
    result contains no profiles if there is no labelled text.
    """
    if not 0 < size <= MAX_PROFILE_SIZE:
        raise InvalidSettingsError(
            f"a profile has 1 to {MAX_PROFILE_SIZE} n-grams, not {size}"
        )
    counts = aggregate_corpus_counts(
        docs.where(F.col("lang").isNotNull()),
        partial(_count_ngrams_by_language, *_build_char_tables()),
        "lang string, gram bigint",
        F.col("lang").cast("string"),
    )
    top_ngrams = top_n_per_group(counts, ["lang"], [F.desc("n"), "gram"], size, "rank")
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))
    profiles = top_ngrams.groupBy("lang").agg(sorted_ngrams.gram)
    return LanguageProfiles(
        dict(sorted(collect_at_most(profiles, MAX_LANGUAGES, "languages"))), size
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    top_grams: int = 300,
    min_score: float = 0.2,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and an ``accepted`` flag.

    The distance is the sum of rank differences between the text's ``top_grams`` most frequent
    n-grams and the profile; a missing n-gram incurs a penalty equal to the profile size. The score
    is ``1 - distance / max_distance``. Texts in a script or language without a profile score low,
    and are rejected below ``min_score``. Ties go to the first language in code point order.

    Null texts and texts without letters get ``und`` with score 0 and are rejected. If there are no
    profiles, every text gets ``und`` with score 0 and is accepted if it contains a letter. Returns
    one row per input row.
    """
    languages = list(profiles.grams)
    vocabulary = np.unique(
        np.array(
            [ngram for profile in profiles.grams.values() for ngram in profile],
            np.int64,
        )
    )
    ranks = np.full((len(vocabulary), len(languages)), np.iinfo(np.int16).max, np.int16)
    for language_index, ngrams in enumerate(profiles.grams.values()):
        ranks[np.searchsorted(vocabulary, ngrams), language_index] = np.arange(
            len(ngrams)
        )
    char_tables = _build_char_tables()
    penalty = profiles.size

    def predict(text: bytes) -> tuple[str, float, bool]:
        text_ngrams = _top_ngrams(_extract_ngrams(*char_tables, text), top_grams)
        if not len(text_ngrams) or not languages:
            return UNDETERMINED, 0.0, len(text_ngrams) > 0
        indices = np.searchsorted(vocabulary, text_ngrams).clip(max=len(vocabulary) - 1)
        text_ranks = np.flatnonzero(vocabulary[indices] == text_ngrams)
        rank_diffs = np.abs(ranks[indices[text_ranks]] - text_ranks[:, None]).clip(
            max=penalty
        )
        distances = rank_diffs.sum(axis=0) + penalty * (
            len(text_ngrams) - len(text_ranks)
        )
        score = 1 - int(distances.min()) / (penalty * len(text_ngrams))
        return languages[distances.argmin()], score, score >= min_score

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(predict, texts.to_pylist())))

    return annotate(
        docs, predict_batch, "lang_pred string, score double, accepted boolean"
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build case-folding and is-letter lookup tables for all 16-bit code points.

    Characters other than letters and combining marks fold to the word separator.
    """
    folded = np.full(1 << 16, _WORD_SEPARATOR, np.uint16)
    is_letter = np.zeros(1 << 16, bool)
    for code in range(1 << 16):
        is_letter[code] = chr(code).isalpha() or code in _SURROGATES
        if is_letter[code] or unicodedata.category(chr(code)).startswith("M"):
            folded[code] = ord(chr(code).lower()[0])
    return folded, is_letter


def _extract_ngrams(
    folded: np.ndarray, is_letter: np.ndarray, text: bytes
) -> np.ndarray:
    """Return all encoded character n-grams, with words joined and padded by a single space."""
    raw_codes = code_points(b" " + text + b" ").astype(np.intp)
    if len(non_bmp_indices := np.flatnonzero(raw_codes >> 16)):
        is_alpha = np.char.isalpha(
            raw_codes[non_bmp_indices].astype(np.uint32).view("U1")
        )
        surrogate_codes = _SURROGATES.start + raw_codes[non_bmp_indices] % len(
            _SURROGATES
        )
        raw_codes[non_bmp_indices] = np.where(
            is_alpha, surrogate_codes, _WORD_SEPARATOR
        )
    if not is_letter[raw_codes].any():
        return np.zeros(0, np.int64)
    codes = folded[raw_codes]
    in_word = codes != _WORD_SEPARATOR
    normalized = codes[np.append(True, in_word[1:] | in_word[:-1])].astype(np.int64)
    ngrams = [normalized]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 16 | normalized[offset:])
    return np.concatenate([codes[in_word], *ngrams[1:]])


def _top_ngrams(ngrams: np.ndarray, limit: int) -> np.ndarray:
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    sorted_keys = np.sort(np.arange(len(unique_ngrams)) - (counts << 32))
    return unique_ngrams[sorted_keys[:limit] & 0xFFFFFFFF]


def _count_ngrams_by_language(
    folded: np.ndarray, is_letter: np.ndarray, texts: pa.Array, languages: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    by_lang: dict[str, list[np.ndarray]] = {}
    for text, language in zip(texts.to_pylist(), languages.to_pylist()):
        by_lang.setdefault(language, []).append(
            _extract_ngrams(folded, is_letter, text)
        )
    counts = [
        np.unique(np.concatenate(ngrams), return_counts=True)
        for ngrams in by_lang.values()
    ]
    language_indices = np.repeat(
        np.arange(len(by_lang)), [len(ngrams) for ngrams, _ in counts]
    )
    return pa.array(list(by_lang)).take(language_indices), *map(
        np.concatenate, zip(*counts)
    )
