"""Class labels and their binary encoding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each positive label (1) to its negative label (0).
LABEL_PAIRS = {"deceptive": "truthful", "fake": "real"}

# Encoding of recognized lowercase labels: 1 for deceptive and 0 for truthful.
LABEL_ENCODING = {"1": 1, "1.0": 1, "deceptive": 1, "fake": 1}
LABEL_ENCODING |= {"0": 0, "0.0": 0, "truthful": 0, "real": 0, "genuine": 0}


def get_label_pair_mapping(labels: Iterable) -> dict[str, str]:
    """Return a mapping to ``'1'``/``'0'`` if all labels belong to one pair, else an empty dict."""
    distinct_labels = set(labels)
    for positive, negative in LABEL_PAIRS.items():
        if distinct_labels <= {positive, negative}:
            return {positive: "1", negative: "0"}
    return {}


def is_single_label_pair(label: Column) -> Column:
    """Return an aggregate checking whether all lowercase labels in a group belong to one pair."""
    return F.greatest(*(F.bool_and(label.isin(*pair)) for pair in LABEL_PAIRS.items()))


def encode_paired_label(label: Column) -> Column:
    """Encode a lowercase label as ``'1'`` or ``'0'``. The label must belong to a known pair."""
    return F.when(label.isin(*LABEL_PAIRS), "1").otherwise("0")


def binary_label(label: Column | str, positive: str = "deceptive") -> Column:
    """Encode the positive label as 1, its counterpart as 0 and others as null, ignoring case."""
    normalized = F.lower(label)
    return F.when(normalized == positive, 1).when(
        normalized == LABEL_PAIRS[positive], 0
    )
