import itertools
import random
import time

import numpy as np
import pytest

from staysift.llm import tagger as network
from staysift.llm.pii import find_pii, fit_tagger, redact_pii
from staysift.llm.pii_examples import generate_labelled_examples
from staysift.llm.pii_patterns import Span, find_pattern_spans
from tests.llm import brute_force
from tests.llm.support import documents, create_edge_case_documents, prose
from tests.support import collect_sorted_rows

# All addresses, numbers and keys in this module are synthetic test data.


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(3)
    parts = [
        *"a@@...-+  ()é01",
        "b.c",
        "255",
        "256",
        "1.2.",
        "4111111111111111",
        "+49 30 1234567",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert find_pattern_spans(text) == brute_force.pattern_spans(text), text


def test_patterns_take_linear_time_on_long_runs():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + " @",
        "7" * 10**6,
        "+1" + " " * 10**6,
        "0" * 10**5 + "1.2.3.4",
    ):
        assert len(find_pattern_spans(text)) == text.endswith(".4")
    assert time.process_time() - start_time < 10


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v + rng.normal(0, 0.1, v.shape)
        for k, v in network.init_weights(5, rng).items()
    }
    symbols = rng.integers(3, size=(4, 2))
    tags = np.array([[0, 3], [1, 4], [2, 4], [0, 1]])
    loss, gradients = network.loss_and_gradients(weights, symbols, tags)
    for name, values in weights.items():
        step = 1e-7 * rng.normal(size=values.shape)
        perturbed_loss, _ = network.loss_and_gradients(
            weights | {name: values + step}, symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        ), name


def test_viterbi_on_candidate_positions_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    paths = np.pad(
        np.array(list(itertools.product(range(5), repeat=6))), [(0, 0), (1, 1)]
    )
    n_skipped = 0
    for _ in range(300):
        transitions = network.transitions({"transitions": rng.normal(0, 1, (5, 5))})
        scores = rng.normal(0, 3, (6, 5))
        scores[:, network.OUTSIDE_TAG] += rng.choice([-3, 3, 12], 6)
        path_scores = scores[range(6), paths[:, 1:-1]].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        gains = network.max_span_gains(scores[:, :, None], transitions)[:, :, 0]
        candidates = np.flatnonzero(
            network.find_candidate_positions(gains, transitions)
        )
        tags = np.zeros(6, int)
        tags[candidates] = network.viterbi_decode(
            candidates, scores[candidates], transitions
        )
        assert list(tags) == list(paths[path_scores.argmax(), 1:-1])
        n_skipped += 6 - len(candidates)
    assert n_skipped > 100


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    examples = generate_labelled_examples([prose(i) for i in range(50)], 500, seed=99)
    predictions = tagger.spans([text.encode() for text, _ in examples])
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    actual = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    assert len(expected & actual) > 0.95 * max(len(expected), len(actual))


def test_span_is_detected_once_across_window_boundaries(tagger):
    secret = "0123456789abcdef0123456789abcdef01234567"
    filler = prose("filler", 400)
    starts = range(network.STRIDE - 50, network.STRIDE + 10)
    texts = [f"{filler[-start + 1 :]} {secret} {filler}".encode() for start in starts]
    assert tagger.spans(texts) == [
        [Span("secret", start, start + 40)] for start in starts
    ]


def test_detects_and_redacts_both_pattern_and_tagger_spans(spark, tagger):
    text = (
        "😀 mail jo.ann@example.org or jo [at] example [dot] org, call (202) 555-0143 on 2024-05-17 "
        "from 192.0.2.7 about 1234 5678 9012 3456 and version 2.0"
    )
    docs_df = documents(spark, [text])
    spans = find_pii(docs_df, tagger).first().spans
    assert [(s.kind, text[s.start : s.end], s.by_pattern) for s in spans] == [
        ("email", "jo.ann@example.org", True),
        ("email", "jo [at] example [dot] org", False),
        ("phone", "(202) 555-0143", False),
        ("ip", "192.0.2.7", True),
        ("card", "1234 5678 9012 3456", False),
    ]
    assert redact_pii(docs_df, tagger).first().text == (
        "😀 mail <EMAIL> or <EMAIL>, call <PHONE> on 2024-05-17 from <IP> "
        "about <CARD> and version 2.0"
    )


def test_edge_case_rows_without_pii_are_unchanged(spark, tagger):
    docs_df = create_edge_case_documents(spark)
    assert all(row.spans == [] for row in find_pii(docs_df, tagger).collect())
    redacted = redact_pii(docs_df, tagger).toArrow().select(docs_df.columns)
    assert collect_sorted_rows(redacted) == collect_sorted_rows(docs_df)


def test_fit_tagger_supports_empty_corpus_and_custom_entity_types(spark):
    empty_df = documents(spark, [])
    trained_tagger = fit_tagger(
        empty_df, [("badge Q-77", [Span("badge", 6, 10)])], steps=2
    )
    assert trained_tagger.kinds[-1] == "badge"
    assert find_pii(empty_df, trained_tagger).isEmpty()
