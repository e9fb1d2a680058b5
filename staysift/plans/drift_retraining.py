"""Check for drift weekly, retrain when it is detected, and promote the candidate if it is better.

Drift is measured on two distributions over each week's submissions: the serving model's predicted
probabilities and its vocabulary coverage per text. The baseline is the model's first four weeks.
Drift is detected when either divergence exceeds a threshold plus a margin for sampling noise.

A candidate is then trained on the labelled corpus and the audit labels available so far, excluding
a fixed fraction of posts held out from all candidates. It is promoted if its log loss is lower than
the serving model's on the stored test split plus the held-out audits. Every audit label is thus
used for either training or validation. No decision uses submissions or audits from after its week.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staysift.frames import collect_at_most, create_local_dataframe, rebalance_scan
from staysift.functions.basics import timestamp_literal, period_start
from staysift.functions.bins import bin_counts, assign_proportion_bin
from staysift.functions.text import has_content
from staysift.model import Model
from staysift.operators.evaluation import compute_model_metrics
from staysift.operators.scoring import predict_with_coverage
from staysift.operators.training import train
from staysift.plans.retraining import build_audit_examples
from staysift.session import run_concurrently
from staysift.settings import TrainSettings
from staysift.sources.models import load_model, save_model
from staysift.sources.stored import StoredTable, VersionedFolder

MAX_WEEKS = 10_000

_BASELINE_WEEKS = 4

_BINS = 10
# The 99th percentile of the chi-squared distribution with _BINS - 1 degrees of freedom.
_CHI_SQUARE_CRITICAL_VALUE = 21.666

_DECISION_SCHEMA = (
    "week_start date, model_name string, n_submissions bigint, action string, next_model string, "
    "baseline_from date, baseline_to date, last_attempt date, score_shift double, "
    "wording_shift double, shift_limit double, n_validation bigint, serving_log_loss double, "
    "candidate_log_loss double"
)


@dataclass(frozen=True)
class RetrainingDecision:
    """One week's metrics and action, plus the state needed to process the next week.

    ``action`` is ``steady`` when there is no drift. Otherwise it is ``promoted``, ``rejected`` or
    ``waiting`` (for audit labels or for the cooldown to end). Metrics are null for weeks without
    texts, and for the first week with texts, which has no baseline.
    """

    week_start: date
    model_name: str
    n_submissions: int
    action: str
    next_model: str
    baseline_from: date
    baseline_to: date
    last_attempt: date | None
    score_shift: float | None = None
    wording_shift: float | None = None
    shift_limit: float | None = None
    n_validation: int | None = None
    serving_log_loss: float | None = None
    candidate_log_loss: float | None = None

    @property
    def has_drifted(self) -> bool:
        threshold = self.shift_limit
        return (
            threshold is not None
            and max(self.score_shift, self.wording_shift) > threshold
        )

    def has_in_baseline(self, week_start: date) -> bool:
        return self.baseline_from <= week_start <= self.baseline_to


@dataclass(frozen=True)
class DriftRetrainingJob:
    """Drift-triggered retraining. ``corpus`` and ``holdout`` need ``text`` and a 1/0 ``label``.

    Under ``output``, the job writes the ``decisions`` table, every candidate to ``models/<name>``,
    and the serving model to ``service`` for scoring jobs to read.

    Audits for one in every ``held_out_every`` posts are reserved for validating candidates.
    ``pause`` is the cooldown between retraining attempts.
    """

    feed: DataFrame
    audits: DataFrame
    corpus: DataFrame
    holdout: DataFrame
    output: str
    shift_threshold: float = 0.1
    settings: TrainSettings = TrainSettings()
    pause: timedelta = timedelta(0)
    held_out_every: int = 5

    def catch_up(self, initial: Model, as_of: datetime | None = None) -> DataFrame:
        """Process every week that has submissions but no decision yet, and return all decisions.

        Decisions are final. On a live feed, pass the current time as ``as_of`` to defer the
        incomplete week to a later run. An interrupted run resumes from its last commit.
        """
        spark = self._spark
        weeks_df = self.feed.select(period_start("received_at")).distinct()
        weeks = sorted(
            start for (start,) in collect_at_most(weeks_df, MAX_WEEKS, "weeks")
        )
        weeks = [week for week in weeks if as_of is None or _week_end(week) <= as_of]
        table = StoredTable(spark, f"{self.output}/decisions")
        latest_row = (
            table.read().orderBy(F.desc("week_start")).first()
            if table.latest()
            else None
        )
        last_decision = RetrainingDecision(*latest_row) if latest_row else None
        while True:
            is_initial = (
                last_decision is None or last_decision.next_model == initial.name
            )
            serving_model = (
                initial
                if is_initial
                else load_model(spark, self._location(last_decision.next_model))
            )
            self._put_into_service(serving_model)
            decisions = self._until_promotion(serving_model, last_decision, weeks)
            table.append(
                create_local_dataframe(
                    spark, map(astuple, decisions), _DECISION_SCHEMA
                ).coalesce(1)
            )
            if not decisions or decisions[-1].action != "promoted":
                return table.read()
            last_decision = decisions[-1]

    def _until_promotion(
        self,
        serving_model: Model,
        last_decision: RetrainingDecision | None,
        weeks: Sequence[date],
    ) -> list[RetrainingDecision]:
        pending_weeks = [
            week
            for week in weeks
            if not last_decision or week > last_decision.week_start
        ]
        if not pending_weeks:
            return []
        baseline_weeks = (
            list(filter(last_decision.has_in_baseline, weeks)) if last_decision else []
        )
        decisions, baseline = [], []
        for week in self._histograms(
            serving_model,
            baseline_weeks + pending_weeks,
            at_first=len(baseline_weeks) + 2,
        ):
            if week.week_start in pending_weeks:
                last_decision = self._check(
                    serving_model,
                    baseline,
                    week,
                    last_decision and last_decision.last_attempt,
                )
                if last_decision.has_drifted:
                    last_decision = self._retrain(serving_model, last_decision)
                decisions.append(last_decision)
                if last_decision.action == "promoted":
                    break
            if last_decision.has_in_baseline(week.week_start) and sum(week.scores):
                baseline.append(week)
        return decisions

    def _histograms(
        self, model: Model, weeks: Sequence[date], at_first: int
    ) -> Iterator[Row]:
        """Yield the score and vocabulary coverage histograms for each week, in order.

        The batch size starts at ``at_first`` weeks and doubles on each pass. This keeps the number
        of passes low and limits the work discarded on a promotion to roughly the work already used.
        """
        received_at = F.col("received_at")
        batch_size = at_first
        while weeks:
            batch = weeks[:batch_size]
            weeks = weeks[batch_size:]
            batch_size = 2 * batch_size
            in_range = (received_at >= timestamp_literal(batch[0])) & (
                received_at < timestamp_literal(_week_end(batch[-1]))
            )
            texts = self.feed.where(in_range).select(period_start(received_at), "text")
            scored_df = predict_with_coverage(
                rebalance_scan(texts.where(texts.week_start.isin(batch))), model
            )
            binned_df = scored_df.select(
                "week_start",
                has_content("text").cast("int").alias("is_scored"),
                assign_proportion_bin("p_deceptive", _BINS).alias("scores"),
                assign_proportion_bin("known_share", _BINS).alias("wording"),
            )
            histogram_cols = (
                bin_counts(name, _BINS, "is_scored").alias(name)
                for name in ("scores", "wording")
            )
            yield from sorted(
                binned_df.groupBy("week_start").agg(*histogram_cols).collect()
            )

    def _check(
        self,
        serving_model: Model,
        baseline: list[Row],
        week: Row,
        last_attempt: date | None,
    ) -> RetrainingDecision:
        next_baseline = [*baseline, week][:_BASELINE_WEEKS]
        decision = RetrainingDecision(
            week_start=week.week_start,
            model_name=serving_model.name,
            n_submissions=sum(week.scores),
            action="steady",
            next_model=serving_model.name,
            baseline_from=next_baseline[0].week_start,
            baseline_to=next_baseline[-1].week_start,
            last_attempt=last_attempt,
        )
        if not baseline or not decision.n_submissions:
            return decision
        baseline_scores, baseline_coverage = np.sum(
            [[row.scores, row.wording] for row in baseline], axis=0
        )
        noise_margin = _CHI_SQUARE_CRITICAL_VALUE * (
            1 / int(baseline_scores.sum()) + 1 / decision.n_submissions
        )
        return replace(
            decision,
            score_shift=_jeffreys_divergence(baseline_scores, week.scores),
            wording_shift=_jeffreys_divergence(baseline_coverage, week.wording),
            shift_limit=self.shift_threshold + noise_margin,
        )

    def _retrain(
        self, serving_model: Model, decision: RetrainingDecision
    ) -> RetrainingDecision:
        week = decision.week_start
        week_end = _week_end(decision.week_start)
        if decision.last_attempt and week < decision.last_attempt + self.pause:
            return replace(decision, action="waiting")
        available_examples = self._examples.where(
            F.col("decided_at") < timestamp_literal(week_end)
        )
        is_held_out = F.pmod(F.xxhash64("post_id"), self.held_out_every) == 0
        if available_examples.isEmpty():
            return replace(decision, action="waiting")

        train_examples = available_examples.where(~is_held_out)
        fitted_model = train(
            _union_examples(self.corpus, train_examples),
            serving_model.analyzer.stop_words,
            self.settings,
        )
        candidate = replace(
            fitted_model, name=f"retrained-{week}", released_at=week_end
        )
        validation_df = _union_examples(
            self.holdout, available_examples.where(is_held_out)
        )
        serving_metrics, candidate_metrics, _ = run_concurrently(
            self._spark,
            [
                compute_model_metrics(validation_df, serving_model).first,
                compute_model_metrics(validation_df, candidate).first,
                partial(
                    save_model, self._spark, candidate, self._location(candidate.name)
                ),
            ],
        )
        evaluated_decision = replace(
            decision,
            action="rejected",
            last_attempt=week,
            n_validation=candidate_metrics.n_rows,
            serving_log_loss=serving_metrics.log_loss,
            candidate_log_loss=candidate_metrics.log_loss,
        )
        if (
            not candidate_metrics.n_rows
            or candidate_metrics.log_loss >= serving_metrics.log_loss
        ):
            return evaluated_decision
        new_baseline = {"baseline_from": week, "baseline_to": week}
        return replace(
            evaluated_decision,
            action="promoted",
            next_model=candidate.name,
            **new_baseline,
        )

    def _put_into_service(self, model: Model) -> None:
        serving_folder = VersionedFolder(self._spark, f"{self.output}/service")
        if not serving_folder.ends_with(model.name):
            save_model(self._spark, model, serving_folder.path, tag=model.name)

    def _location(self, model_name: str) -> str:
        return f"{self.output}/models/{model_name}"

    @property
    def _spark(self) -> SparkSession:
        return self.feed.sparkSession

    @cached_property
    def _examples(self) -> DataFrame:
        return build_audit_examples(self.audits, self.feed)


def _week_end(week_start: date) -> datetime:
    return datetime.combine(week_start + timedelta(weeks=1), time())


def _union_examples(base_df: DataFrame, examples: DataFrame) -> DataFrame:
    return rebalance_scan(base_df.select("text", "label")).unionByName(
        examples.select("text", "label")
    )


def _jeffreys_divergence(
    baseline_counts: Sequence[int], current_counts: Sequence[int]
) -> float:
    """Compute the Jeffreys divergence of two histograms, with additive smoothing of 0.5 per bin.

    Unlike PSI, which gives empty bins a proportion of 1e-8, this is robust to a single outlier.
    """
    baseline, current = (
        np.add(counts, 0.5) for counts in (baseline_counts, current_counts)
    )
    baseline = baseline / baseline.sum()
    current = current / current.sum()
    return float(np.sum((baseline - current) * np.log(baseline / current)))
