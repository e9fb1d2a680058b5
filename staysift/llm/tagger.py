"""A character-level BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015).

The network is small because it runs on every character of a corpus. Arrays use the last axis as the
batch dimension and stack both LSTM directions, so each time step takes only a few vectorized
operations.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from staysift.llm.batches import sizes_to_offsets, changes, code_points, ranges
from staysift.llm.learning import Adam, Parameters
from staysift.llm.pii_patterns import Span

EMBEDDING, HIDDEN = 8, 12

# Each window scores STRIDE characters, with MARGIN characters of context on each side.
STRIDE, MARGIN = 320, 32

# BIO encoding: tag 0 is outside any span. Span kind k has begin tag 2k + 1 and inside tag 2k + 2.
OUTSIDE_TAG = 0

# Character IDs are ASCII codes, with two control codes reused for padding and non-ASCII characters.
_PADDING, _NON_ASCII = 0, 127
_WINDOW_BATCH_SIZE = 640
_TRAINING_LENGTH, _TRAINING_BATCH = 80, 96
_INVALID_TRANSITION_SCORE = -1e4


@dataclass(frozen=True)
class Tagger:
    """A trained tagger, holding its span kinds and network weights."""

    kinds: tuple[str, ...]
    weights: Parameters

    def spans(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Predict the spans in each UTF-8 text, independently of the other texts in the batch.

        Windows overlap, and each character takes its emission scores from the window in which it
        has the most context. The CRF then decodes each text as a single sequence, so a span that
        crosses a window boundary is returned once, unsplit and with a single kind.
        """
        encoded_texts = [_encode_chars(text) for text in texts]
        lengths = np.array([len(ids) for ids in encoded_texts], np.int64)
        n_windows = -(-lengths // STRIDE)
        text_offsets = sizes_to_offsets(n_windows * STRIDE + 2 * MARGIN)
        padded_ids = np.full(text_offsets[-1] + STRIDE + 2 * MARGIN, _PADDING, np.uint8)
        is_text = np.zeros(len(padded_ids), bool)
        for start, ids in zip(text_offsets + MARGIN, encoded_texts):
            padded_ids[start : start + len(ids)], is_text[start : start + len(ids)] = (
                ids,
                True,
            )
        text_indices, window_indices = ranges(np.zeros_like(n_windows), n_windows)
        window_starts = text_offsets[text_indices] + window_indices * STRIDE

        trans_scores = transitions(self.weights)
        stride_offsets = np.arange(MARGIN, MARGIN + STRIDE)
        gains = np.zeros((2, len(padded_ids)), np.float32)
        for batch_starts, emissions in self._scores(padded_ids, window_starts):
            gains[:, batch_starts[:, None] + stride_offsets] = max_span_gains(
                emissions, trans_scores
            ).swapaxes(1, 2)
        gains[:, ~is_text] = _INVALID_TRANSITION_SCORE
        is_candidate = find_candidate_positions(gains, trans_scores) & is_text

        # The emission scores of a long text would not all fit in memory, so recompute them for the
        # candidate positions.
        candidate_emissions = [np.zeros((0, len(trans_scores)))]
        has_candidates = is_candidate[window_starts[:, None] + stride_offsets].any(
            axis=1
        )
        for batch_starts, emissions in self._scores(
            padded_ids, window_starts[has_candidates]
        ):
            window, step = np.nonzero(
                is_candidate[batch_starts[:, None] + stride_offsets]
            )
            candidate_emissions.append(emissions[step, :, window])
        positions = np.flatnonzero(is_candidate)
        tags = viterbi_decode(
            positions, np.concatenate(candidate_emissions), trans_scores
        )

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        positions = positions[tags != OUTSIDE_TAG]
        tags = tags[tags != OUTSIDE_TAG]
        is_begin = tags % 2 == 1
        rows = np.searchsorted(text_offsets, positions[is_begin], "right") - 1
        span_bounds = (
            [positions[is_begin], positions[np.roll(is_begin, -1)] + 1]
            - text_offsets[rows]
            - MARGIN
        )
        for row, tag, start, end in zip(rows, tags[is_begin], *span_bounds.tolist()):
            spans_by_text[row].append(Span(self.kinds[tag // 2], start, end))
        return spans_by_text

    def _scores(
        self, padded_ids: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of window start offsets and their emission scores, excluding margins."""
        windows = np.lib.stride_tricks.sliding_window_view(
            padded_ids, STRIDE + 2 * MARGIN
        )
        for batch_starts in np.array_split(
            window_starts, len(window_starts) // _WINDOW_BATCH_SIZE + 1
        ):
            if len(batch_starts):
                hidden = _compute_hidden_states(self.weights, windows[batch_starts].T)
                yield batch_starts, _emission_scores(
                    self.weights, hidden[MARGIN:-MARGIN]
                )


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    steps: int,
    seed: int,
) -> Tagger:
    """Train a tagger by maximum likelihood on random subsequences of the labelled examples."""
    separator = np.full(MARGIN // 2, _PADDING, np.uint8)
    encoded_texts = [
        np.append(_encode_chars(text.encode()), separator) for text, _ in examples
    ]
    char_ids = np.concatenate(
        [*encoded_texts, np.full(_TRAINING_LENGTH, _PADDING, np.uint8)]
    )
    tags = np.full(len(char_ids), OUTSIDE_TAG)
    for offset, (_, spans) in zip(
        sizes_to_offsets([len(ids) for ids in encoded_texts]), examples
    ):
        prev_end = 0
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if prev_end <= start < end:
                tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
                tags[offset + start] -= 1
                prev_end = end

    rng = np.random.default_rng(seed)
    weights = init_weights(2 * len(kinds) + 1, rng)
    optimiser = Adam(weights)
    for step in range(steps):
        window_starts = rng.integers(len(char_ids), size=_TRAINING_BATCH)
        batch_indices = (window_starts + np.arange(_TRAINING_LENGTH)[:, None]) % len(
            char_ids
        )
        _, gradients = loss_and_gradients(
            weights, char_ids[batch_indices], tags[batch_indices]
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients.values()))
        normalized_grads = {
            name: grad / max(grad_norm, 1e-12) for name, grad in gradients.items()
        }
        optimiser.step(normalized_grads, rate=0.03 * min(1, 2 * (1 - step / steps)))
    return Tagger(tuple(kinds), weights)


def init_weights(n_tags: int, rng: np.random.Generator) -> Parameters:
    """Initialize random weights, with similar embeddings within each character class.

    The classes are digits, uppercase letters, and lowercase letters plus non-ASCII characters.
    """
    embedding = rng.normal(0, 1, (_NON_ASCII + 1, EMBEDDING))
    for char_class in (
        string.digits,
        string.ascii_uppercase,
        string.ascii_lowercase + chr(_NON_ASCII),
    ):
        char_ids = list(char_class.encode())
        embedding[char_ids] = embedding[char_ids[0]] + 0.1 * embedding[char_ids]
    gates = rng.normal(0, 0.15, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
    gates[:, HIDDEN : 2 * HIDDEN, -1] = 0.5
    weights = {
        "embedding": embedding,
        "gates": gates,
        "output": rng.normal(0, 0.2, (n_tags, 2 * HIDDEN)),
        "bias": np.zeros((n_tags, 1)),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def transitions(weights: Parameters) -> np.ndarray:
    """Return the transition scores, indexed by previous tag (row) and next tag (column).

    Invalid transitions are masked: an inside tag must follow a tag of the same span kind.
    """
    from_tag, to_tag = np.indices(weights["transitions"].shape)
    is_valid = (
        (to_tag == OUTSIDE_TAG)
        | (to_tag % 2 == 1)
        | (to_tag == from_tag)
        | (to_tag == from_tag + 1)
    )
    return np.where(
        is_valid, weights["transitions"], np.float32(_INVALID_TRANSITION_SCORE)
    )


def max_span_gains(emissions: np.ndarray, trans_scores: np.ndarray) -> np.ndarray:
    """Return upper bounds on the score gain over ``OUTSIDE_TAG`` for begin tags and all span tags.

    ``emissions`` has shape (step, tag, window). Each of the two bounds has shape (step, window).
    """
    incoming = trans_scores.diagonal().copy()
    incoming[1::2] = trans_scores[:, 1::2].max(axis=0) + (
        trans_scores.diagonal(1)[1::2] - incoming[2::2]
    ).clip(min=0)
    gains = np.full((2, *emissions[:, OUTSIDE_TAG].shape), -np.inf, emissions.dtype)
    for tag in range(1, len(trans_scores)):
        np.maximum(
            gains[1 - tag % 2],
            emissions[:, tag] + incoming[tag],
            out=gains[1 - tag % 2],
        )
    np.maximum(*gains, out=gains[1])
    return gains - (emissions[:, OUTSIDE_TAG] + incoming[OUTSIDE_TAG])


def find_candidate_positions(gains: np.ndarray, trans_scores: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the best path may differ from ``OUTSIDE_TAG``.

    ``gains`` holds the bounds from :func:`max_span_gains` along a text. A run of spans can only be
    on the best path if it improves the total score. Only positions outside every potentially
    improving run are pruned, so decoding remains exact.
    """
    begin_gains = gains[0]
    cumulative_gains = np.cumsum(gains[1], dtype=np.float64)
    best_start = np.maximum.accumulate(begin_gains - cumulative_gains)
    best_end = np.maximum.accumulate(cumulative_gains[::-1])[::-1]
    return (
        best_start + best_end
        >= trans_scores[OUTSIDE_TAG, OUTSIDE_TAG] - trans_scores[1:, OUTSIDE_TAG].max()
    )


def viterbi_decode(
    positions: np.ndarray, emissions: np.ndarray, trans_scores: np.ndarray
) -> np.ndarray:
    """Decode all contiguous runs of positions as a batch, assuming ``OUTSIDE_TAG`` around each."""
    run_starts = np.flatnonzero(changes(positions - np.arange(len(positions))))
    run_lengths = np.diff(run_starts, append=len(positions))
    order = np.argsort(-run_lengths)
    run_starts = run_starts[order]
    run_lengths = run_lengths[order]
    active_counts = np.searchsorted(
        -run_lengths, -np.arange(run_lengths.max(initial=0))
    )

    best_scores = np.full((len(run_starts), len(trans_scores)), -np.inf)
    best_scores[:, OUTSIDE_TAG] = 0
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step, n_active in enumerate(active_counts):
        path_scores = best_scores[:n_active, None, :] + trans_scores.T
        backpointers[run_starts[:n_active] + step] = path_scores.argmax(axis=2)
        best_scores[:n_active] = (
            path_scores.max(axis=2) + emissions[run_starts[:n_active] + step]
        )
    tags = np.zeros(len(positions), np.int64)
    current_tags = (best_scores + trans_scores[:, OUTSIDE_TAG]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        indices = run_starts[: active_counts[step]] + step
        tags[indices] = current_tags[: len(indices)]
        current_tags[: len(indices)] = backpointers[indices, tags[indices]]
    return tags


def loss_and_gradients(
    weights: Parameters, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Parameters]:
    """Compute the negative log-likelihood of ``tags``, shaped (step, window), and its gradients."""
    cache: list[tuple[np.ndarray, ...]] = []
    hidden = _compute_hidden_states(weights, char_ids, cache)
    loss, d_emissions, d_transitions = _crf_loss_and_gradients(
        _emission_scores(weights, hidden), transitions(weights), tags
    )

    seq_len, batch_size = char_ids.shape
    d_hidden = (weights["output"].T @ d_emissions).reshape(
        seq_len, 2, HIDDEN, batch_size
    )
    d_hidden[:, 1] = d_hidden[::-1, 1]
    d_gates = np.zeros_like(weights["gates"])
    d_inputs = np.zeros((seq_len, 2, EMBEDDING, batch_size), d_gates.dtype)
    d_state, d_cell = np.zeros_like(cache[0][0]), 0.0
    for step in reversed(range(seq_len)):
        state, gates, prev_cell, tanh_cell = cache[step]
        input_gate, forget_gate, output_gate, cell_gate = gates.swapaxes(0, 1)
        d_output = d_hidden[step] + d_state[:, :HIDDEN]
        d_cell = d_cell + d_output * output_gate * (1 - tanh_cell**2)
        d_activations = [
            d_cell * cell_gate,
            d_cell * prev_cell,
            d_output * tanh_cell,
            d_cell * input_gate,
        ]
        d_preactivations = np.stack(d_activations, axis=1)
        d_preactivations[:, :3] *= 2 * gates[:, :3] * (1 - gates[:, :3])
        d_preactivations[:, 3] *= 1 - cell_gate**2
        d_preactivations = d_preactivations.reshape(2, 4 * HIDDEN, batch_size)
        d_gates += d_preactivations @ state.swapaxes(1, 2)
        d_state = weights["gates"].swapaxes(1, 2) @ d_preactivations
        d_cell = d_cell * forget_gate
        d_inputs[step] = d_state[:, HIDDEN:-1]

    d_inputs_by_dim = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    d_embedding = [
        np.bincount(char_ids.ravel(), grad.ravel(), _NON_ASCII + 1)
        for grad in d_inputs_by_dim
    ]
    return loss, {
        "embedding": np.stack(d_embedding, axis=1).astype(d_gates.dtype),
        "gates": d_gates,
        "output": (d_emissions @ hidden.swapaxes(1, 2)).sum(axis=0),
        "bias": d_emissions.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def _encode_chars(text: bytes) -> np.ndarray:
    return code_points(text).clip(max=_NON_ASCII).astype(np.uint8)


def _compute_hidden_states(
    weights: Parameters, char_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states of both LSTM directions, with shape (step, unit, window).

    The input, forget and output gates use (1 + tanh) / 2 as their activation.
    """
    (seq_len, batch_size), dtype = char_ids.shape, weights["gates"].dtype
    state = np.zeros((2, HIDDEN + EMBEDDING + 1, batch_size), dtype)
    state[:, -1] = 1
    gate_buffer = np.empty((2, 4 * HIDDEN, batch_size), dtype)
    gates = gate_buffer.reshape(2, 4, HIDDEN, batch_size)
    input_gate, forget_gate, output_gate, cell_gate = gates.swapaxes(0, 1)
    cell = np.zeros((2, HIDDEN, batch_size), dtype)
    hidden = np.empty((seq_len, 2, HIDDEN, batch_size), dtype)
    for step, step_ids in enumerate(np.stack([char_ids, char_ids[::-1]], axis=1)):
        state[:, HIDDEN:-1] = weights["embedding"].take(step_ids, axis=0).swapaxes(1, 2)
        np.tanh(np.matmul(weights["gates"], state, out=gate_buffer), out=gate_buffer)
        gates[:, :3] += 1
        gates[:, :3] *= 0.5
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * cell_gate
        tanh_cell = np.tanh(cell)
        if cache is not None:
            cache.append((state.copy(), gates.copy(), prev_cell, tanh_cell))
        np.multiply(output_gate, tanh_cell, out=state[:, :HIDDEN])
        hidden[step, 0], hidden[seq_len - 1 - step, 1] = state[:, :HIDDEN]
    return hidden.reshape(seq_len, 2 * HIDDEN, batch_size)


def _emission_scores(weights: Parameters, hidden: np.ndarray) -> np.ndarray:
    emissions = weights["output"] @ hidden
    emissions += weights["bias"]
    return emissions


def _crf_loss_and_gradients(
    emissions: np.ndarray, trans_scores: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients using forward-backward."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions.clip(min=-30))
    exp_trans = np.exp(trans_scores)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    normalizers = np.empty_like(exp_emissions[:, :1])
    for step in range(len(emissions)):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        # The epsilon keeps small path probabilities out of the subnormal range, which is slow.
        forward[step] = forward[step] / normalizers[step] + 1e-20
    exp_emissions /= normalizers
    for step in range(len(emissions) - 1, 0, -1):
        backward[step - 1] = exp_trans @ (exp_emissions[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(trans_scores))[:, None]).astype(
        emissions.dtype
    )
    observed_trans = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_trans = exp_trans * (
        forward[:-1] @ (exp_emissions * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot_tags * emissions).sum()
        - (observed_trans * trans_scores).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_trans - observed_trans,
    )
