"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staysift.llm.batches import (
    DIGITS,
    LETTERS,
    PUNCTUATION,
    Tokens,
    flatten_texts,
    unflatten_texts,
    tokenize,
)

# Seed lexicons in English, German, French and Spanish. Training adds corpus-specific words.
INSULTS = """
    clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum
    stupid trash ugly useless worthless
    abschaum blöd depp dumm trottel versager
    abruti crétin débile imbécile minable ordure
    asqueroso basura estúpido idiota imbécil tonto
""".split()
PROFANITY = """
    asshole bastard bitch bullshit crap damn fuck fucking shit
    arschloch scheiße
    connard merde putain salaud
    cabrón gilipollas joder mierda
""".split()
THREATS = (
    "hate kill murder strangle hasse töten umbringen crever tuer matar odio".split()
)
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein tu toi vous tú usted eres".split()
)

# Leetspeak digits and symbols, and the letters they map to.
STAND_INS, STOOD_FOR = "013457@$!", "oieastasi"

# A lexicon match targets the reader if a second-person word is at most this many words away.
PROXIMITY_WINDOW_WORDS = 5
# Sliding window size for the peak match count, which unlike density is not diluted in long texts.
BURST_WINDOW_WORDS = 200

# A lexicon may also contain word prefixes of these lengths, to match inflected forms.
STEM_LENGTHS = (5, 7)

_OBFUSCATION_CHARS = "@$!*"
_TIERS = ("insult", "profanity", "threat", "strong", "weak", "hostile")

FEATURES = (
    *(f"{tier}_{measure}" for tier in _TIERS for measure in ("density", "variety")),
    *("burst", "second_person", "aimed", "closeness"),
    *(
        "capitals",
        "exclamations",
        "punctuation",
        "obfuscated",
        "obfuscated_hits",
        "length",
    ),
)


class Lexicon(NamedTuple):
    """Words and stems associated with toxicity in labelled texts, by strength of association."""

    strong: tuple[str, ...] = ()
    weak: tuple[str, ...] = ()


def normalize_words(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return lowercased, deobfuscated tokens and a mask of those that were obfuscated.

    Trailing symbols are stripped as punctuation. In tokens that contain letters, leetspeak is
    decoded and runs of three or more identical letters are collapsed to one.
    """
    tokens = tokenize(texts, LETTERS + DIGITS + _OBFUSCATION_CHARS.encode(), lower=True)
    trimmed = pc.utf8_lower(
        pc.ascii_ltrim(pc.ascii_rtrim(tokens.distinct, _OBFUSCATION_CHARS), "!*")
    )
    data, offsets = flatten_texts(trimmed)
    leet_table = bytes.maketrans(STAND_INS.encode(), STOOD_FOR.encode())
    translated = np.frombuffer(data.tobytes().translate(leet_table), np.uint8)

    is_repeat = np.zeros(len(translated) + 1, bool)
    is_repeat[1:-1] = (translated[1:] == translated[:-1]) & (translated[1:] < 0x80)
    is_repeat[offsets] = False
    drop_indices = np.flatnonzero(
        is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    )
    normalized = unflatten_texts(
        np.delete(translated, drop_indices),
        offsets - np.searchsorted(drop_indices, offsets),
    )

    is_word = pc.not_equal(
        pc.ascii_trim(trimmed, string.digits + _OBFUSCATION_CHARS), ""
    )
    normalized = pc.if_else(is_word, normalized.view(pa.string()), trimmed)
    is_obfuscated = pc.and_(
        is_word,
        pc.or_(pc.not_equal(normalized, trimmed), pc.match_substring(normalized, "*")),
    )
    encoded = normalized.dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)[tokens.ids]
    return (
        Tokens(encoded.dictionary, ids, tokens.bounds),
        np.asarray(is_obfuscated)[tokens.ids],
    )


def lexicon_entry_forms(words: pa.Array) -> list[pa.Array]:
    """Return the lexicon lookup keys: the full words and their hyphen-suffixed stems."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    return [words, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Empty texts get all zeros."""
    words, is_obfuscated = normalize_words(texts)
    rows = words.rows
    n_words = words.sizes.clip(min=1)
    forms = lexicon_entry_forms(words.distinct)

    def match_vocabulary(vocabulary: list[str] | tuple[str, ...]) -> np.ndarray:
        entries = pa.array(vocabulary, pa.string())
        return np.any([np.asarray(pc.is_in(form, entries)) for form in forms], axis=0)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(rows[positions], minlength=len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, rows[positions], values)
        return result

    is_insult, is_profanity, is_threat, is_strong, is_weak = map(
        match_vocabulary, (INSULTS, PROFANITY, THREATS, *lexicon)
    )
    is_hostile = is_insult | is_profanity | is_strong
    columns = []
    for tier_mask in (
        is_insult,
        is_profanity,
        is_threat,
        is_strong,
        is_weak,
        is_hostile,
    ):
        hits = np.flatnonzero(tier_mask[words.ids])
        unique_indices = np.unique(
            rows[hits] * len(tier_mask) + words.ids[hits], return_index=True
        )[1]
        columns += [
            count_per_text(hits) / n_words,
            count_per_text(hits[unique_indices]),
        ]

    # Offset each text's positions by a full window so that these features never cross text boundaries.
    hits = np.flatnonzero(is_hostile[words.ids])
    second_person_hits = np.flatnonzero(match_vocabulary(SECOND_PERSON)[words.ids])
    hit_pos = hits + rows[hits] * BURST_WINDOW_WORDS
    second_person_pos = np.concatenate(
        [
            [-np.inf],
            second_person_hits + rows[second_person_hits] * BURST_WINDOW_WORDS,
            [np.inf],
        ]
    )
    next_indices = np.searchsorted(second_person_pos, hit_pos)
    distance = np.minimum(
        second_person_pos[next_indices] - hit_pos,
        hit_pos - second_person_pos[next_indices - 1],
    )
    columns += [
        max_per_text(
            hits,
            np.searchsorted(hit_pos, hit_pos + BURST_WINDOW_WORDS)
            - np.arange(len(hits)),
        ),
        count_per_text(second_person_hits) / n_words,
        count_per_text(hits[distance <= PROXIMITY_WINDOW_WORDS]),
        max_per_text(hits, (distance < BURST_WINDOW_WORDS) / (1 + distance)),
    ]

    encoded_texts = texts.to_pylist()
    n_bytes = np.array([len(text) for text in encoded_texts])
    for char_class in (string.ascii_uppercase.encode(), b"!", PUNCTUATION):
        n_other_bytes = np.array(
            [len(text.translate(None, char_class)) for text in encoded_texts]
        )
        columns.append((n_bytes - n_other_bytes) / n_bytes.clip(min=1))
    columns += [
        count_per_text(is_obfuscated) / n_words,
        count_per_text(hits[is_obfuscated[hits]]),
        np.log1p(words.sizes),
    ]
    return np.column_stack(columns)
