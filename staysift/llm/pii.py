"""PII detection and redaction using regex patterns combined with a neural tagger."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.llm.documents import annotate, text_or_empty
from staysift.llm.learning import bounded_sample
from staysift.llm.pii_examples import PII_TEMPLATES, generate_labelled_examples
from staysift.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from staysift.llm.tagger import Tagger, train_tagger

PASSAGE_CHARS = 400
NUM_TRAINING_EXAMPLES = 6_000

# Every built-in PII kind has at least seven characters, including a digit, an @ or the bracket of
# an obfuscated @. Predicted spans that fail this check are ordinary words or spurious fragments.
_PII_CANDIDATE_PATTERN = re.compile(r"(?=.{7}).*?[0-9@(\[]", re.DOTALL)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def fit_tagger(
    docs: DataFrame,
    labelled: Sequence[tuple[str, Sequence[Span]]] = (),
    *,
    max_passages: int = 2_000,
    steps: int = 500,
    seed: int = 0,
) -> Tagger:
    """Train the tagger on any ``labelled`` texts plus synthetic examples built from the corpus.

    Synthetic examples are built by sampling one passage from each of up to ``max_passages``
    documents and injecting fake PII values. Random words are used if the corpus has no text.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    n_offsets = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    passage = F.substring(
        "text", (F.pmod(F.xxhash64("text"), n_offsets) + 1).cast("int"), PASSAGE_CHARS
    )
    doc_passages = texts.select("doc_id", passage.alias("passage"))
    sample = bounded_sample(
        doc_passages, F.struct("doc_id", "passage"), max_passages, seed
    )
    passages = sorted(
        row[0] for row in sample.select(F.make_valid_utf8("passage")).collect()
    )
    custom_kinds = {
        span[0] for _, spans in labelled for span in spans
    } - PII_TEMPLATES.keys()
    examples = [
        *labelled,
        *generate_labelled_examples(passages, NUM_TRAINING_EXAMPLES, seed),
    ]
    return train_tagger(examples, [*PII_TEMPLATES, *sorted(custom_kinds)], steps, seed)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of detected PII with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are zero-based code points, and ``end`` is exclusive. All pattern matches are included.
    Tagger spans are added unless they are contained in a pattern match or overlap one of the same
    kind. Spans are sorted by start, then kind. Null or empty texts have no spans. Returns one row
    per input row, regardless of ID.
    """

    def detect_batch(texts: pa.Array) -> list[list]:
        return [_detect_spans(texts.to_pylist(), tagger)]

    return annotate(docs, detect_batch, f"spans {_SPANS_SCHEMA}")


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first span's kind. All other
    text is unchanged, and nulls are preserved.
    """

    def redact_batch(texts: pa.Array, null_mask: pa.Array) -> list[list[str | None]]:
        encoded = texts.to_pylist()
        rows = zip(encoded, _detect_spans(encoded, tagger), null_mask.to_pylist())
        return [
            [
                None if is_null else _redact_spans(text.decode(), spans)
                for text, spans, is_null in rows
            ]
        ]

    return annotate(docs, redact_batch, "text string", F.col("text").isNull())


def _detect_spans(
    texts: list[bytes], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    results = []
    for text, tagger_spans in zip(map(bytes.decode, texts), tagger.spans(texts)):
        pattern_spans = find_pattern_spans(text)
        candidates = [
            s
            for s in tagger_spans
            if s.kind not in PII_TEMPLATES
            or _PII_CANDIDATE_PATTERN.match(text, s.start, s.end)
        ]
        spans = [(*span, True) for span in pattern_spans]
        spans += [
            (*span, False) for span in _filter_new_spans(candidates, pattern_spans)
        ]
        results.append(sorted(spans, key=lambda span: (span[1], kinds.index(span[0]))))
    return results


def _filter_new_spans(
    tagger_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    starts = [match.start for match in pattern_spans]
    max_ends = list(accumulate((match.end for match in pattern_spans), max))

    def is_redundant(span: Span) -> bool:
        nearby = pattern_spans[
            bisect_right(max_ends, span.start) : bisect_right(starts, span.end - 1)
        ]
        return any(
            match.kind == span.kind
            or (match.start <= span.start and span.end <= match.end)
            for match in nearby
            if match.end > span.start
        )

    return [span for span in tagger_spans if not is_redundant(span)]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
