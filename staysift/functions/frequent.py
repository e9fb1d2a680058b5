"""Per-partition Misra-Gries summaries for finding frequent terms."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def summarize(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Summarize the ``terms`` list column into at most ``capacity`` (term, total) counters.

    Each count is underestimated by at most ``N / (capacity + 1)``, for N total term occurrences.
    """
    summaries = []
    for batch in batches:
        counts = pc.value_counts(batch["terms"].flatten())
        summaries.append(pa.record_batch(counts.flatten(), ["term", "total"]))
        if sum(map(len, summaries)) > 2 * capacity:
            summaries = [_merge_summaries(summaries, capacity)]
    if summaries:
        yield _merge_summaries(summaries, capacity)


def _merge_summaries(summaries: list[pa.RecordBatch], capacity: int) -> pa.RecordBatch:
    counters = pa.concat_batches(summaries)
    encoded = counters["term"].dictionary_encode()
    terms = encoded.dictionary
    totals = np.bincount(
        encoded.indices.to_numpy(), counters["total"].to_numpy()
    ).astype(np.int64)
    if len(terms) > capacity:
        sorted_indices = np.argsort(-totals, kind="stable")
        top_indices = sorted_indices[:capacity]
        cutoff_index = sorted_indices[capacity]
        terms = terms.take(top_indices)
        totals = totals[top_indices] - totals[cutoff_index]
    return pa.record_batch([terms, totals], ["term", "total"])
