"""Fixed-order ARIMA without a constant, fitted by conditional sum of squares.

The fit conditions on the first p differenced values, whose residuals are set to zero. The model is
parameterized by partial autocorrelations in [-1, 1], which cover exactly the non-explosive models. The loss
often has several local minima, so a grid search runs first and its best point is refined with shrinking steps.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

from tonnecast.models.components import compute_scales

MAX_ORDER = (3, 2, 3)

# Grid points per coefficient, indexed by the number of coefficients.
_GRID_POINTS = (1, 19, 19, 7, 5, 3, 3)
_REFINEMENT_STEPS = 60


def check_order(order: Sequence[int]) -> None:
    if len(order) != 3 or not all(
        value in range(limit + 1) for value, limit in zip(order, MAX_ORDER)
    ):
        raise ValueError(
            f"the order must be p, d and q between 0 and {MAX_ORDER}, got {order}"
        )


def min_series_length(order: Sequence[int]) -> int:
    return sum(order) + 3


def _pacf_to_ar_coefs(pacf: np.ndarray) -> list[np.ndarray]:
    """Convert partial autocorrelations to AR coefficients using the Durbin-Levinson recursion."""
    coefs = []
    for partial in pacf:
        coefs = [
            coef - partial * reversed_coef
            for coef, reversed_coef in zip(coefs, coefs[::-1])
        ] + [partial]
    return coefs


def _pacf_to_arma_coefs(pacf: np.ndarray, p: int) -> tuple[list, list]:
    return _pacf_to_ar_coefs(pacf[:p]), [-coef for coef in _pacf_to_ar_coefs(-pacf[p:])]


def _run_arma(
    differences: np.ndarray, pacf: np.ndarray, p: int, horizon: int = 0
) -> tuple[np.ndarray, list]:
    """Return the residual sum of squares per candidate and series, and the next ``horizon`` forecast differences."""
    ar, ma = _pacf_to_arma_coefs(pacf, p)
    loss = np.zeros(pacf.shape[1:])
    values, residuals = list(differences[:p]), [0.0] * len(ma)

    def predict_next() -> np.ndarray:
        terms = [*zip(ar, reversed(values)), *zip(ma, residuals)]
        return sum((coef * lagged for coef, lagged in terms), np.zeros_like(loss))

    for value in differences[p:]:
        residual = np.nan_to_num(value - predict_next())
        loss += residual**2
        values.append(value)
        residuals = [residual, *residuals[:-1]]
    for _ in range(horizon):
        values.append(predict_next())
        residuals = [0.0, *residuals[:-1]]
    return loss, values[len(differences) :]


def _fit_partial_autocorrelations(
    differences: np.ndarray, p: int, q: int
) -> np.ndarray:
    n_coefs = p + q
    series_idx = np.arange(differences.shape[1])

    def select_best(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best_idx = _run_arma(differences, candidates, p)[0].argmin(axis=0)
        return candidates[:, best_idx, series_idx], best_idx

    # Sort by norm so that ties go to the candidate closest to white noise.
    grid = np.array(
        sorted(
            product(np.linspace(-0.9, 0.9, _GRID_POINTS[n_coefs]), repeat=n_coefs),
            key=np.linalg.norm,
        )
    )
    pacf, _ = select_best(np.repeat(grid.T[:, :, None], len(series_idx), axis=2))
    directions = np.hstack([np.zeros((n_coefs, 1)), np.eye(n_coefs), -np.eye(n_coefs)])
    step_size = np.full(len(series_idx), 1 / _GRID_POINTS[n_coefs])
    for _ in range(_REFINEMENT_STEPS):
        pacf, best_idx = select_best(
            (pacf[:, None] + directions[:, :, None] * step_size).clip(-1, 1)
        )
        step_size[best_idx == 0] /= 2
    return pacf


def fixed_arima(batch: np.ndarray, order: Sequence[int], horizon: int) -> dict:
    """Fit each series and return its ``ar``, ``ma`` and ``forecast``.

    Each series must have no gaps and at least ``min_series_length`` observations.
    """
    check_order(order)
    p, d, q = order
    scales = compute_scales(batch)
    diffs_by_order = [
        np.diff(batch / scales, diff_order, axis=0) for diff_order in range(d + 1)
    ]
    pacf = _fit_partial_autocorrelations(diffs_by_order[-1], p, q)
    forecast = np.array(_run_arma(diffs_by_order.pop(), pacf, p, horizon)[1])
    for differences in reversed(diffs_by_order):
        forecast = differences[-1] + forecast.cumsum(axis=0)
    ar, ma = (
        np.reshape(coefs, (-1, batch.shape[1])).T
        for coefs in _pacf_to_arma_coefs(pacf, p)
    )
    return {"ar": ar, "ma": ma, "forecast": (forecast * scales).T}
