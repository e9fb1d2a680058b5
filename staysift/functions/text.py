"""Column expressions for trimming and tokenising review text and building n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysift.functions.basics import evaluate_once

# Unicode whitespace and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Unicode letters, numbers and the underscore. The most common ones are listed first only for speed.
_WORD_CHARACTERS = r"[a-z][\p{L}\p{N}_]"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.regexp_like(text, F.lit(f"[^{WHITE_SPACE}]"))


def words(text: Column | str) -> Column:
    """Lower-case the text and replace every non-word character with a space."""
    return F.regexp_replace(F.lower(text), f"[^{_WORD_CHARACTERS} ]", " ")


def tokens(text: Column | str) -> Column:
    """Extract the :func:`words` of two or more characters, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]{{2,}}"), 0)


def remove_stop_words(token_list: Column, stop_words: Iterable[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    # Only word characters can match a token, so the list needs no escaping. One parsed expression
    # is much faster to build than a literal per word.
    in_list = ", ".join(
        f"'{word}'" for word in sorted(stop_words) if re.fullmatch(r"\w+", word)
    )
    if not in_list:
        return token_list
    return F.call_function(
        "filter", token_list, F.expr(f"token -> token NOT IN ({in_list})")
    )


def ngrams(token_list: Column | str, min_n: int, max_n: int) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` tokens, each joined by single spaces."""
    lengths = range(min_n, max_n + 1)
    return evaluate_once(
        token_list,
        lambda col: F.concat(*(_ngrams_of_length(col, length) for length in lengths)),
    )


def _ngrams_of_length(token_list: Column, length: int) -> Column:
    def build_ngram(last_token: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", *(token_list[start + i] for i in range(length - 1)), last_token
        )

    if length == 1:
        return token_list
    return F.transform(
        F.slice(token_list, length, F.array_size(token_list)), build_ngram
    )
