"""Weighted source mixing by pivotal dependent rounding, using only DataFrame functions.

A source's target implies a fractional number of copies of each document. Rounding independently
would miss the target by a random amount. Pivotal rounding (Deville and Tillé, 1998) instead
transfers fractional mass between two documents until one is fully rounded up or down. Each step
preserves the pair's expected copy counts and total word count, so errors do not accumulate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.frames import materialize
from staysift.functions.basics import safe_divide, total
from staysift.llm.copies import repeat_rows, replicate_by_quota
from staysift.llm.documents import WORD, document_key, text_or_empty
from staysift.operators.joins import join_lookup
from staysift.operators.ordering import with_global_index

Weights = Mapping[str | None, float] | Sequence[float]

# Number of candidate documents combined in each node of the reduction tree.
FAN_IN = 256


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row to sample. ``docs`` must also have a ``source`` column.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence assigned round-robin to the sources in code point order. The total word budget is
    ``budget`` times the corpus word count. Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed to the other sources by weight.

    Returns one row per input row with ``key``, ``doc_id``, ``source``, ``size`` (in words), the
    source's ``source_size`` and ``target``, ``copies`` and ``taken`` (sampled words). Each source's
    sampled word count is within half a document of its target. The result is deterministic for a
    given seed.

    A null source is treated as a separate source and sorts last. Null or blank texts have size 0
    and are never sampled. Duplicate rows and null IDs are allowed. Empty input gives an empty plan.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise InvalidSettingsError(
            "a mix needs budget >= 0, max_copies >= 1 and fan_in >= 2"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    doc_sizes = docs.select(_mix_key().alias("key"), word_count.alias("size"))
    key_counts = materialize(doc_sizes.groupBy("key", "size").count())
    indexed_docs = materialize(
        repeat_rows(key_counts, "count", "repeat")
        .withColumn("stratum", F.struct("key.source"))
        .withColumn("draw", F.xxhash64("key", "repeat", F.lit(seed)))
        .drop("count", "repeat")
        .withColumn("row", F.monotonically_increasing_id())
    )
    sources = _with_targets(
        _with_source_weights(indexed_docs, weights), budget, max_copies
    )
    sampling_rate = F.least(
        safe_divide("target", "source_size"), F.lit(float(max_copies))
    )
    doc_rates = join_lookup(indexed_docs, sources, ["stratum"]).withColumn(
        "rate", sampling_rate
    )

    max_rows = sources.agg(F.max("n_rows")).first()[0] or 0
    rounded_up = _select_rows_to_round_up(doc_rates, max_rows, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return doc_rates.join(rounded_up, "row", "left").select(
        "key",
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to ``plan``, adding a zero-based ``copy`` index.

    Copy counts are summed across rows with the same ID, text and source, and one representative
    row is replicated.
    """
    quotas = plan.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return replicate_by_quota(docs, _mix_key(), quotas, "copy")


def _mix_key() -> Column:
    return document_key().withField("source", F.col("source").cast("string"))


def _with_source_weights(df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise InvalidSettingsError("a mix needs weights, and none may be negative")
    sources = df.groupBy("stratum").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    source = F.col("stratum.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(key), float(value))
            for key, value in weights.items()
        )
        return materialize(sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0))))
    indexed_sources = with_global_index(sources, [source.asc_nulls_last()], "place")
    weight = F.lit([float(value) for value in values])[
        (F.col("place") % len(values)).cast("int")
    ]
    return indexed_sources.withColumn("weight", weight).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    max_words = F.col("source_size") * max_copies
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            total("source_size"),
            total(F.when(is_capped, max_words)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _select_rows_to_round_up(
    doc_rates: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Return the ``row`` IDs whose fractional copy count is rounded up.

    Each node of a source's reduction tree rounds all but one of its documents and passes that one
    to its parent with the residual mass. The document left at the root is rounded to nearest.
    """
    fraction = F.col("rate") - F.floor("rate")
    pending = doc_rates.where((fraction > 0) & (F.col("size") > 0)).select(
        "stratum",
        F.pmod("draw", F.ceil(F.col("n_rows") / fan_in)).alias("node"),
        F.struct("draw", "row", "size", (fraction * F.col("size")).alias("mass")).alias(
            "holder"
        ),
    )
    rounded_up = []
    while not rounded_up or fan_in ** len(rounded_up) < max_source_rows:
        nodes = pending.groupBy("stratum", "node").agg(
            F.sort_array(F.collect_list("holder")).alias("entrants")
        )
        node_result = _pivotal_sample(F.col("entrants"), level=len(rounded_up))
        reduced = materialize(
            nodes.select("stratum", "node", F.inline(F.array(node_result)))
        )
        rounded_up.append(reduced.select(F.explode("raised").alias("row")))
        pending = reduced.select(
            "stratum", F.expr(f"node div {fan_in} AS node"), "holder"
        )
    rounded_up.append(
        pending.where("2 * holder.mass >= holder.size").select("holder.row")
    )
    return reduce(DataFrame.union, rounded_up)


def _pivotal_sample(candidates: Column, level: int) -> Column:
    """Return the rounded-up row IDs (``raised``) and the row with residual mass (``holder``)."""

    def make_state(pivot: Column, rounded_up: Column) -> Column:
        return F.struct(pivot.alias("holder"), rounded_up.alias("raised"))

    def round_pair(state: Column, candidate: Column) -> Column:
        pivot = state["holder"]
        rounded_up = state["raised"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer(recipient: Column, donor: Column) -> Column:
            residual = donor.withField("mass", total_mass - recipient["size"])
            round_up_state = make_state(
                residual, F.array_append(rounded_up, recipient["row"])
            )
            merged_state = make_state(
                recipient.withField("mass", total_mass), rounded_up
            )
            return F.when(total_mass >= recipient["size"], round_up_state).otherwise(
                merged_state
            )

        # The pivot gets its min or max feasible mass, with probabilities that preserve its mean.
        min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
        max_mass = F.least(total_mass, pivot["size"])
        uniform = F.pmod(
            F.xxhash64(candidate["draw"], F.lit(level)), F.lit(1 << 53)
        ) / (1 << 53)
        pivot_gains = min_mass + uniform * (max_mass - min_mass) < pivot["mass"]
        return F.when(pivot_gains, transfer(pivot, candidate)).otherwise(
            transfer(candidate, pivot)
        )

    initial_state = make_state(candidates[0], F.array().cast("array<bigint>"))
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, round_pair
    )
