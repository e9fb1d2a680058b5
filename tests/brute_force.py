"""Brute-force reference implementations used to verify the library's results."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np


def terms(text, stop_words=(), shortest=1, longest=2) -> Counter:
    words = [
        word for word in re.findall(r"\w\w+", text.lower()) if word not in stop_words
    ]
    return Counter(
        " ".join(words[start : start + n])
        for n in range(shortest, longest + 1)
        for start in range(len(words) - n + 1)
    )


class ReferenceTfidf:
    """A vectorizer that fits a vocabulary and transforms texts into a dense TF-IDF matrix."""

    def __init__(
        self, texts, stop_words=(), shortest=1, longest=2, max_features=20_000
    ):
        self.rules = set(stop_words), shortest, longest
        term_freq, doc_freq = Counter(), Counter()
        for counts in (terms(text, *self.rules) for text in texts):
            term_freq.update(counts)
            doc_freq.update(counts.keys())
        self.terms = sorted(
            sorted(term_freq, key=lambda term: (-term_freq[term], term))[:max_features]
        )
        self.idf = np.array(
            [math.log((1 + len(texts)) / (1 + doc_freq[t])) + 1 for t in self.terms]
        )

    def matrix(self, texts) -> np.ndarray:
        term_to_index = {term: index for index, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(term_to_index)))
        for row, text in enumerate(texts):
            for term, count in terms(text, *self.rules).items():
                if term in term_to_index:
                    matrix[row, term_to_index[term]] = (
                        count * self.idf[term_to_index[term]]
                    )
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )


class ExactLogisticRegression:
    """Logistic regression in dual form, solved to convergence with Newton's method."""

    def __init__(self, texts, labels, **feature_settings):
        self.features = ReferenceTfidf(texts, **feature_settings)
        self.classes = sorted(set(labels))
        x = self.features.matrix(texts)
        target = np.array(
            [[label == name for name in self.classes] for label in labels], float
        )
        class_offset = 1 if len(self.classes) == 2 else 0
        n, k = len(x), len(self.classes) - class_offset
        # The logits are design @ params, and the primal coefficients are x.T @ params[:n].
        design = np.column_stack([x @ x.T, np.ones(n)])
        params = np.zeros((n + 1, k))
        for _ in range(30):
            p = self._softmax(design @ params)[:, class_offset:]
            residual = np.vstack(
                [params[:n] + p - target[:, class_offset:], params[:n].sum(0)]
            )
            if np.abs(residual).max() < 1e-10:
                break
            jacobian = np.zeros((n + 1, k, n + 1, k))
            softmax_jacobian = p[:, :, None] * (np.eye(k) - p[:, None, :])
            jacobian[:n] = softmax_jacobian[:, :, None, :] * design[:, None, :, None]
            jacobian[np.arange(n), :, np.arange(n), :] += np.eye(k)
            jacobian[n, :, :n, :] = np.eye(k)[:, None, :]
            jacobian[n, :, n, :] = 1 - class_offset
            step = np.linalg.solve(jacobian.reshape(params.size, -1), residual.ravel())
            params -= step.reshape(params.shape)
        else:
            raise AssertionError("Newton's method did not converge")
        self.coefs = x.T @ params[:n]
        self.intercepts = params[n]

    def probabilities(self, texts) -> np.ndarray:
        return self._softmax(self.features.matrix(texts) @ self.coefs + self.intercepts)

    def of_labels(self, texts, labels) -> np.ndarray:
        """Return the predicted probability of the given label for each text."""
        class_indices = [self.classes.index(label) for label in labels]
        return self.probabilities(texts)[np.arange(len(texts)), class_indices]

    def _softmax(self, logits):
        if len(self.classes) == 2:
            logits = np.column_stack([np.zeros(len(logits)), logits])
        return np.exp(logits) / np.exp(logits).sum(1, keepdims=True)


def psi(baseline_counts, current_counts):
    if not sum(baseline_counts) or not sum(current_counts):
        return None
    proportions = (
        [n / sum(counts) or 1e-8 for n in counts]
        for counts in (baseline_counts, current_counts)
    )
    return sum((b - c) * math.log(b / c) for b, c in zip(*proportions))


def ks_statistic(sample_a, sample_b):
    if not len(sample_a) or not len(sample_b):
        return None
    sample_a, sample_b = np.asarray(sample_a), np.asarray(sample_b)
    return max(
        abs(np.mean(sample_a <= x) - np.mean(sample_b <= x))
        for x in {*sample_a, *sample_b}
    )


def exact_ks_p_value(statistic, n, m) -> float:
    """Compute the p-value from an exact count of lattice paths deviating by under ``statistic``."""
    threshold = round(statistic * n * m)
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (
                path_counts[j] + (path_counts[j - 1] if j else 0)
                if abs(i * m - j * n) < threshold
                else 0
            )
    return float(1 - Fraction(path_counts[m], math.comb(n + m, n)))


def read_csv(content: str):
    """Parse CSV records character by character, returning None for an unterminated quote."""
    content = content.removeprefix("\ufeff")
    records = []
    record = []
    field = ""
    state = "start"
    pos = 0
    while pos < len(content):
        char, pair = content[pos], content[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if pair == '""':
                field, pos = field + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                field += char
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif char == "\n" or pair == "\r\n":
            if record or state != "start":
                records.append([*record, field])
            record = []
            field = ""
            state = "start"
            pos = pos + (char == "\r")
        else:
            field, state = field + char, "plain"
    if state == "quoted":
        return None
    return [*records, [*record, field]] if record or state != "start" else records
