"""Fit ensemble weights that minimize validation error, constrained to be non-negative and sum to 1.

*Cases* are validation rows with an ``actual`` and one forecast column per model. Spark aggregates
them to a few means, from which the weights are solved on the driver.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.operators.scoring import mae, rmse, total_error_rate
from tonnecast.session import register_package_pickle_by_value

log = logging.getLogger(__name__)

# The absolute error solver stops once the relative optimality gap is within this tolerance.
_MAE_GAP_TOLERANCE = 1e-3
_MAX_PASSES = 100

# Scale-free metrics skip cases whose divisor is null or below this threshold.
_MIN_DIVISOR = 1e-6


@dataclass(frozen=True)
class Blend:
    """Ensemble weights with per-model and ensemble errors. The errors are None if there were no cases."""

    weights: dict[str, float]
    model_errors: dict[str, float] | None = None
    error: float | None = None

    def applied_to(self, columns: Mapping[str, str] | None = None) -> Column:
        """Return the weighted sum of the forecast columns. Column names default to the model names."""
        column_map = columns or {model: model for model in self.weights}
        return sum(
            F.col(column_map[model]) * weight for model, weight in self.weights.items()
        )


def _solve_sum_to_one_weights(moments: np.ndarray) -> np.ndarray:
    """Solve for the least-squares weights that sum to 1. Weights may be negative."""
    n_models = len(moments)
    kkt_matrix = np.ones((n_models + 1, n_models + 1))
    kkt_matrix[:n_models, :n_models] = moments / (moments.max() or 1)
    kkt_matrix[n_models, n_models] = 0
    weights = np.linalg.lstsq(kkt_matrix, np.eye(n_models + 1)[n_models])[0][:n_models]
    return weights / weights.sum()


def _minimize_squared_error(errors: DataFrame):
    """Minimize squared error exactly in one pass: solve every model subset and keep the best feasible solution."""
    error_cols = errors.columns
    n_models = len(errors.columns)
    mean_products = errors.selectExpr(
        *[f"avg({a} * {b})" for a in error_cols for b in error_cols]
    ).first()
    if mean_products[0] is None:
        return None
    moments = np.reshape(mean_products, (n_models, n_models))
    best_weights = np.eye(n_models)[0]
    best_mse = moments[0, 0]
    for size in range(1, n_models + 1):
        for subset in map(list, combinations(range(n_models), size)):
            weights = np.zeros(n_models)
            weights[subset] = _solve_sum_to_one_weights(moments[np.ix_(subset, subset)])
            mse = max(weights @ moments @ weights, 0.0)
            # A larger subset must improve the MSE by more than floating-point error.
            if weights.min() >= 0 and mse < best_mse * (1 - 1e-12 * (size - 1)):
                best_weights, best_mse = weights, mse
    return best_weights, np.sqrt(moments.diagonal()), np.sqrt(best_mse)


def _compute_cutting_planes(errors: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Compute a cutting plane (subgradient) of the mean absolute error at each candidate weight vector.

    An optional ``tilt`` column adds that multiple of the signed error, giving a quantile loss.
    Each task computes partial sums for all candidates at once to avoid exploding cases by candidate.
    """
    register_package_pickle_by_value()
    names = errors.drop("tilt").columns
    has_tilt = "tilt" in errors.columns

    def sum_subgradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros(candidates.shape), 0
        for batch in (batch.drop_null() for batch in batches):
            err = np.array([batch[name].to_numpy() for name in names])
            tilt = batch["tilt"].to_numpy() if has_tilt else 0
            for plane, weights in zip(sums, candidates):
                plane += (
                    err * (np.sign((weights[:, None] * err).sum(axis=0)) + tilt)
                ).sum(axis=1)
            count += len(batch)
        if count:
            yield pa.record_batch(
                [range(len(candidates)), [count] * len(candidates), *sums.T],
                ["probe", "n", *names],
            )

    schema = ", ".join(["probe long", "n long", *(f"{name} double" for name in names)])
    partials = errors.select(
        [F.col(name).cast("double") for name in errors.columns]
    ).mapInArrow(sum_subgradients, schema)
    planes = partials.groupBy("probe").agg(
        *[F.sum(name) / F.sum("n") for name in names]
    )
    return np.array([plane[1:] for plane in sorted(planes.collect())])


def _solve_minimax_weights(planes: np.ndarray) -> np.ndarray:
    """Find the weights that minimize the maximum over the planes, solving the matrix game by the simplex method."""
    n_planes, n_models = planes.shape
    payoffs = 1 + (planes - planes.min()) / (np.ptp(planes) or 1)
    tableau = np.block(
        [
            [payoffs, np.eye(n_planes), np.ones((n_planes, 1))],
            [-np.ones((1, n_models)), np.zeros((1, n_planes + 1))],
        ]
    )
    basis = np.arange(n_models, n_models + n_planes)
    while (entering := np.flatnonzero(tableau[-1, :-1] < -1e-11)).size:
        column = tableau[:, entering[0]].copy()
        eligible = np.flatnonzero(column[:-1] > 1e-11)
        row = eligible[
            np.lexsort((basis[eligible], tableau[eligible, -1] / column[eligible]))[0]
        ]
        pivot = tableau[row] / column[row]
        tableau -= np.outer(column, pivot)
        tableau[row], basis[row] = pivot, entering[0]
    weights = np.bincount(basis, tableau[:-1, -1].clip(0), n_models)[:n_models]
    return weights / weights.sum()


def _minimize_absolute_error(errors: DataFrame):
    """Minimize absolute error with Kelley's cutting-plane method.

    Each pass evaluates a few candidate weight vectors and tightens a lower bound.
    """
    vertices = np.eye(len(errors.drop("tilt").columns))

    def generate_candidates(centre: np.ndarray, radius: float) -> np.ndarray:
        neighbours = [
            centre + factor * radius * (vertices - centre)
            for factor in (1, 0.5, 0.15, -0.15, -0.5)
        ]
        candidates = np.vstack([*neighbours, centre]).clip(0)
        return candidates / candidates.sum(axis=1, keepdims=True)

    candidates = np.vstack([vertices, generate_candidates(vertices.mean(axis=0), 0.7)])
    planes = _compute_cutting_planes(errors, candidates)
    if not planes.size:
        return None
    for iteration in range(1, _MAX_PASSES):
        minimax_weights = _solve_minimax_weights(planes)
        losses = (planes * candidates).sum(axis=1)
        gap = losses.min() - (planes @ minimax_weights).max()
        if gap <= _MAE_GAP_TOLERANCE * losses.min() + 1e-12 * losses.max():
            break
        refined = generate_candidates(minimax_weights, 0.3**iteration)
        candidates, planes = np.vstack([candidates, refined]), np.vstack(
            [planes, _compute_cutting_planes(errors, refined)]
        )
    else:
        log.warning(
            "after %d passes, better weights may still lower the error by up to %g",
            _MAX_PASSES,
            gap,
        )
    losses = (planes * candidates).sum(axis=1).clip(0)
    return candidates[losses.argmin()], losses[: len(vertices)], losses.min()


# Maps each metric to its solver and the SQL expression that each case's error is divided by.
_SOLVERS_BY_METRIC = {
    "rmse": (_minimize_squared_error, "1"),
    "mae": (_minimize_absolute_error, "1"),
    "mape": (_minimize_absolute_error, "actual"),
    "mase": (_minimize_absolute_error, "usual_change"),
}
METRICS = tuple(_SOLVERS_BY_METRIC)


def best_blend(
    cases: DataFrame, columns: Mapping[str, str], metric: str = "rmse"
) -> Blend:
    """Minimize ``metric`` over materialized cases. ``columns`` maps each model to its forecast column.

    ``mase`` requires a ``usual_change`` column with each series' mean absolute change. Falls back to
    equal weights if there are no cases.
    """
    solver, divisor = _SOLVERS_BY_METRIC[metric]
    errors = [
        f"({column} - actual) / {divisor} AS error_{index}"
        for index, column in enumerate(columns.values())
    ]
    solution = solver(cases.filter(F.expr(divisor) >= _MIN_DIVISOR).selectExpr(*errors))
    if solution is None:
        return Blend(dict.fromkeys(columns, 1 / len(columns)))
    weights, model_errors, error = solution
    return Blend(
        dict(zip(columns, weights.tolist())),
        dict(zip(columns, model_errors.tolist())),
        float(error),
    )


def fit_quantile_weights(cases: DataFrame, models: Sequence[str]) -> dict[str, float]:
    """Minimize the pinball loss over materialized cases, where each model's column is its quantile at ``level``.

    The initial candidates include each individual model, so the blend is no worse than any of them. Falls back to
    equal weights if there are no cases.
    """
    errors = [
        f"{model} - actual AS error_{index}" for index, model in enumerate(models)
    ]
    solution = _minimize_absolute_error(
        cases.selectExpr(*errors, "1 - 2 * level AS tilt")
    )
    return (
        dict(zip(models, solution[0].tolist()))
        if solution
        else dict.fromkeys(models, 1 / len(models))
    )


def leaderboard(cases: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Compute each model's error metrics on the same cases. ``position`` ranks by RMSE, then by name."""

    def build_metrics(model: str, column: str) -> Column:
        error = F.col(column) - F.col("actual")
        return F.struct(
            F.lit(model).alias("model"),
            F.count(error).alias("n_cases"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            total_error_rate(error, "actual").alias("total_error_rate"),
        )

    metrics = cases.agg(
        F.array(*[build_metrics(*pair) for pair in columns.items()]).alias("models")
    )
    position = F.row_number().over(Window.orderBy("rmse", "model"))
    return metrics.select(F.inline("models")).withColumn("position", position)


def identity_column_map(models: Sequence[str]) -> dict[str, str]:
    """Build the ``columns`` mapping for forecast columns that are named after their models."""
    return dict(zip(models, models))
