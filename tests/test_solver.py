"""Check solver cost: bytes collected to the driver, and the size and number of data passes."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysift.frames import create_local_dataframe
from staysift.functions import logistic
from staysift.operators import regression, training
from staysift.queries import training as queries
from tests import brute_force


@pytest.mark.parametrize("n_tasks", [3, 20])
def test_pass_collects_one_vector_regardless_of_task_count(spark, monkeypatch, n_tasks):
    input_df = spark.range(100, numPartitions=n_tasks)
    collected_rows = []
    original_collect = type(input_df).collect

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(input_df), "collect", spy_collect)
    sum_batches = partial(regression._sum, input_df, n_tasks, regression.FAN_IN)
    assert sum_batches(lambda batch: np.full(5, len(batch))).tolist() == [100] * 5
    assert len(collected_rows) == 1


def test_passes_read_compact_blocks_in_one_wave_of_tasks(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    input_stats = []

    def spy_fit_logistic(blocks_df, *args):
        total_bytes = sum(F.sum(F.octet_length(name)) for name in blocks_df.columns)
        input_stats.append(
            (
                blocks_df.rdd.getNumPartitions(),
                *blocks_df.agg(F.count("*"), total_bytes).first(),
            )
        )
        return regression.fit_logistic(blocks_df, *args)

    monkeypatch.setattr(training, "ROWS_PER_SOLVER_TASK", 10)
    monkeypatch.setattr(training, "fit_logistic", spy_fit_logistic)
    ids_df = spark.range(2_000, numPartitions=n_cores + 1)
    corpus_df = ids_df.selectExpr("'aa bb cc dd ee ff' AS text", "id % 2 AS label")
    assert training.train(corpus_df, []).convergence.converged
    [(n_tasks, n_blocks, n_bytes)] = input_stats
    assert n_blocks == n_tasks <= n_cores
    assert n_bytes <= 2_000 * 40


@pytest.mark.parametrize("n_classes", [2, 3])
def test_covariance_preconditioning_reaches_same_optimum_in_fewer_passes(
    spark, monkeypatch, n_classes
):
    # Build synthetic texts from fixed phrases so the terms in each phrase always co-occur.
    rng = random.Random(2)
    phrases = [" ".join(f"p{i}w{j}" for j in range(1 + 2 * i)) for i in range(8)]
    labels = rng.choices(range(n_classes), k=900)
    texts = [
        " ".join(rng.choices(phrases[label:], k=rng.randrange(4))) for label in labels
    ]
    corpus_df = create_local_dataframe(
        spark, zip(texts, labels), "text string, label int"
    )
    optimum = brute_force.ExactLogisticRegression(texts, labels)
    original_sum = regression._sum
    pass_counts = []

    def spy_sum(*args):
        pass_counts[-1] += 1
        return original_sum(*args)

    monkeypatch.setattr(regression, "_sum", spy_sum)
    monkeypatch.setattr(regression, "COVARYING_TERMS", 150)
    for threshold in (len(texts) + 1, len(texts)):
        monkeypatch.setattr(regression, "MIN_ROWS_FOR_COVARIANCES", threshold)
        pass_counts.append(0)
        model = training.train(corpus_df, [])
        assert model.convergence.converged and len(model.vocabulary) > 150
        np.testing.assert_allclose(model.coefs, optimum.coefs, atol=1e-3)
    assert pass_counts[1] < pass_counts[0]


@pytest.mark.parametrize(
    "query",
    [
        queries.cross_validate_by_hotel,
        queries.train_evaluate_multiclass,
        queries.compare_runs,
        queries.staged_run,
        queries.fit_binary,
        queries.cross_source_evaluation,
        queries.retrain_on_audits,
        queries.train_baseline,
    ],
)
def test_covariances_are_collected_in_two_bytes_per_pair(
    spark, small_tables, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    payload_sizes = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        rows = original_collect(df)
        payload_sizes.extend(len(row.sums) for row in rows if "sums" in row)
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    monkeypatch.setattr(regression, "MIN_ROWS_FOR_COVARIANCES", 0)
    monkeypatch.setattr(regression, "COVARYING_TERMS", 900)
    assert not query(spark, small_tables).isEmpty()
    assert max(payload_sizes) == 900 * 901


@pytest.mark.parametrize("copies", [1, 10**5])
def test_float16_factor_inverts_hessian_with_collinear_terms(copies):
    rng = np.random.default_rng(3)
    weights = np.tile(rng.random((500, 20)) * (rng.random((500, 20)) < 0.3), 2) / 4
    n_rows = 500 * copies
    sums = copies * weights.sum(0)
    gram_matrix = copies * weights.T @ weights
    factor = logistic.inverse_factor(
        sums, n_rows, 0.02, gram_matrix[np.tril_indices(40)]
    )
    inverse_hessian = regression._inverse_curvature(factor.astype(np.float16), 40)
    hessian = np.eye(40) + 0.02 * n_rows * np.cov(weights.T, bias=True)
    np.testing.assert_allclose(
        np.linalg.eigvals(inverse_hessian @ hessian), 1, atol=0.05
    )
