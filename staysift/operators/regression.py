"""L2-regularised logistic regression on sparse examples, with one Spark job per pass.

MLlib's estimator always scales features by their standard deviation. That is near zero for rare
terms, so on TF-IDF features it needs hundreds of passes and stops before converging.
Preconditioning with the objective's curvature instead converges in a few dozen.

As the row count grows, regularisation does less to offset correlated terms, such as a phrase and
its words, and convergence takes more passes. On large corpora the preconditioner therefore also
includes the covariances of the most common terms.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staysift.functions.logistic import (
    add_up,
    condensed,
    inverse_factor,
    loss_and_gradient,
    merged_sums,
    moments,
    pair_products,
)
from staysift.model import Convergence

log = logging.getLogger(__name__)

# Convergence threshold on the gradient norm. The L2 penalty makes the objective strongly convex, so
# the coefficient vector is then about this close to the optimum, and each coefficient much closer.
GRADIENT_TOLERANCE = 1e-2
# That bound holds at any size, but small corpora are cheap to fit to a tighter, per-row tolerance.
GRADIENT_TOLERANCE_PER_ROW = 1e-6

# Approximate maximum number of partial sums merged per task. For large models it is reduced so
# that a task's inputs hold about _SUMMED_NUMBERS values.
FAN_IN = 16
_SUMMED_NUMBERS = 40_000_000

# A long L-BFGS history saves passes. Large models cap it at about _REMEMBERED_NUMBERS values.
_REMEMBERED_STEPS = 100
_REMEMBERED_NUMBERS = 40_000_000
_MAX_STEP_TRIALS = 20
# A typical value of p * (1 - p) near the optimum. It affects only the speed of convergence.
_TYPICAL_VARIANCE = 0.02

# At or above this row count, computing covariances for this many terms costs less than the passes
# it saves. Neither value affects the optimum or the stopping criterion.
MIN_ROWS_FOR_COVARIANCES = 250_000
COVARYING_TERMS = 2_048

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_logistic(
    examples: DataFrame,
    class_counts: list[int],
    n_terms: int,
    max_iter: int,
    idf: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray, Convergence]:
    """Fit on cached example blocks; return intercepts, per-term coefficients and convergence.

    Minimises the summed log loss plus half the squared L2 norm of the coefficients.
    """
    n_rows = sum(class_counts)
    n_tasks = examples.rdd.getNumPartitions()
    idf = np.full(n_terms, idf)
    penalty_mask = np.append(np.ones(n_terms), 0.0)
    fan_in = max(min(FAN_IN, _SUMMED_NUMBERS // (n_terms * len(class_counts))), 2)
    tree_sum = partial(_sum, examples, n_tasks, fan_in)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        broadcast_state = examples.sparkSession.sparkContext.broadcast((params, idf))
        sums = tree_sum(lambda batch: loss_and_gradient(batch, *broadcast_state.value))
        broadcast_state.destroy()
        coefs = params * penalty_mask
        return sums[0] + np.sum(coefs**2) / 2, sums[1:].reshape(coefs.shape) + coefs

    sums, sums_of_squares = tree_sum(partial(moments, idf=idf)).reshape(2, -1)
    means = sums / n_rows
    curvature = 1 + _TYPICAL_VARIANCE * (sums_of_squares - sums * means)
    common_terms, inverse_hessian = np.arange(0), np.eye(0)
    if n_rows >= MIN_ROWS_FOR_COVARIANCES and n_terms > 1:
        common_terms = np.sort(np.argsort(-curvature)[:COVARYING_TERMS])
        compute_products = partial(pair_products, idf=idf, chosen=common_terms)
        factorise = partial(
            inverse_factor, sums[common_terms], n_rows, _TYPICAL_VARIANCE
        )
        inverse_hessian = _inverse_curvature(
            tree_sum(compute_products, factorise), len(common_terms)
        )

    def precondition(gradient: np.ndarray) -> np.ndarray:
        """Approximate the Newton step, assuming that only the common terms are correlated."""
        centred = gradient[:, :-1] - gradient[:, -1:] * means
        coefs = centred / curvature
        coefs[:, common_terms] = centred[:, common_terms] @ inverse_hessian
        intercepts = gradient[:, -1] / (_TYPICAL_VARIANCE * n_rows) - np.sum(
            coefs * means, axis=1
        )
        return np.column_stack([coefs, intercepts])

    log_counts = np.log(class_counts)
    prior_logits = (
        np.diff(log_counts)
        if len(class_counts) == 2
        else log_counts - log_counts.mean()
    )
    initial_params = np.column_stack(
        [np.zeros((len(prior_logits), n_terms)), prior_logits]
    )
    tolerance = min(GRADIENT_TOLERANCE, n_rows * GRADIENT_TOLERANCE_PER_ROW)
    solution, gradient_norm = _minimize(
        objective, initial_params, precondition, tolerance, max_iter
    )
    if gradient_norm > tolerance:
        log.warning(
            "the fit stopped before the optimum, at a gradient of length %.3g",
            gradient_norm,
        )
    return (
        solution[:, -1],
        solution[:, :-1].T,
        Convergence(gradient_norm, gradient_norm <= tolerance),
    )


def _inverse_curvature(packed_factor: np.ndarray, n_terms: int) -> np.ndarray:
    """Rebuild the approximate inverse Hessian of a term subset from its triangular factor."""
    factor = np.zeros((n_terms, n_terms))
    factor[np.tri(n_terms, dtype=bool)] = packed_factor
    return factor.T @ factor


def _sum(
    examples: DataFrame,
    n_tasks: int,
    fan_in: int,
    of_batch: Callable[[pa.RecordBatch], np.ndarray],
    condense: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Sum a vector over all examples by tree aggregation, collecting only the total.

    If given, ``condense`` is applied to the total and only its result is collected, as float16.
    """
    sums = examples.mapInArrow(partial(add_up, of_batch=of_batch), "sums binary")
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / fan_in)
        merge = partial(add_up, of_batch=merged_sums)
        sums = sums.repartition(n_tasks).mapInArrow(merge, "sums binary")
    if condense:
        sums = sums.mapInArrow(partial(condensed, condense=condense), "sums binary")
    dtype = np.float16 if condense else np.float64
    return sum(np.frombuffer(row.sums, dtype) for row in sums.collect())


def _minimize(
    objective: Objective,
    params: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
    max_iter: int,
) -> tuple[np.ndarray, float]:
    """Run preconditioned L-BFGS (Liu and Nocedal, 1989); return parameters and gradient norm."""
    loss, gradient = objective(params)
    max_history = max(_REMEMBERED_NUMBERS // (2 * params.size), 3)
    history = deque(maxlen=min(_REMEMBERED_STEPS, max_history))
    for _ in range(max_iter):
        if _dot(gradient, gradient) <= tolerance**2:
            break
        step = -_inverse_hessian_times(gradient, history, precondition)
        for _ in range(_MAX_STEP_TRIALS):
            new_loss, new_gradient = objective(params + step)
            slope = _dot(gradient, step)
            new_slope = _dot(new_gradient, step)
            # A non-positive slope guarantees a decrease, even one lost to floating-point rounding.
            if new_slope <= 0 or new_loss <= loss + 1e-4 * slope:
                break
            step *= min(max(slope / (slope - new_slope), 0.1), 0.5)
        else:
            break
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) <= 0:
            break
        history.append((step, gradient_delta, curvature))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params, math.sqrt(_dot(gradient, gradient))


def _inverse_hessian_times(
    gradient: np.ndarray,
    history: deque,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    alphas = []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, gradient) / curvature)
        gradient = gradient - alphas[-1] * gradient_delta
    result = precondition(gradient)
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / _dot(gradient_delta, precondition(gradient_delta))
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - _dot(gradient_delta, result) / curvature) * step
    return result


def _dot(first: np.ndarray, second: np.ndarray) -> float:
    return float(np.einsum("ij,ij->", first, second))
