"""Automatic seasonal ARIMA fitted by exact Gaussian likelihood, with forecast variances.

Uses the same search as :mod:`tonnecast.models.arima`, but scores each candidate with a Kalman filter. The filter
does not assume that presample innovations are zero, which matters when a series spans only two or three seasons.
"""

import numpy as np

from tonnecast.defaults import SEASON
from tonnecast.functions.tonnes import DECIMALS
from tonnecast.models.arima import (
    FACTORS,
    MAX_ORDERS,
    MEAN,
    Differences,
    check_max_orders,
    free_coefficients,
    is_stable,
    stepwise_search,
)
from tonnecast.models.components import aicc, counts, compute_means, compute_scales
from tonnecast.models.kalman import kalman_filter

MIN_FIT_LENGTH = 6

_AR_FACTORS = [factor for factor in FACTORS if factor[2]]
_FINITE_DIFF_STEP = 1e-6
_STATIONARITY_LIMIT = 0.999

# Approximate number of state values filtered at once, chosen so that the working set fits in the CPU cache.
_STATES_PER_BATCH = 24_000


def _expand_lag_polynomials(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``ar`` and ``ma`` coefficients by lag, up to the highest lag used by any column."""

    def multiply_polynomials(
        nonseasonal: np.ndarray, seasonal: np.ndarray
    ) -> np.ndarray:
        poly, seasonal_poly = (
            np.vstack([np.ones(coefs.shape[1]), -part])
            for part in (nonseasonal, seasonal)
        )
        terms = np.zeros((len(seasonal_poly), SEASON, coefs.shape[1]))
        terms[:, : len(poly)] = seasonal_poly[:, None] * poly
        terms = terms.reshape(len(seasonal_poly) * SEASON, -1)
        return terms[1 : np.flatnonzero(terms.any(axis=1)).max(initial=0) + 1]

    ar, ma, seasonal_ar, seasonal_ma = (coefs[rows] for rows, _, _ in FACTORS)
    return -multiply_polynomials(ar, seasonal_ar), multiply_polynomials(ma, seasonal_ma)


def _align_series_starts(
    batch: np.ndarray, padding: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Shift each series to start at row 0 and append ``padding`` empty rows; return values and observation mask."""
    n = counts(batch)
    time = np.arange(n.max() + padding)[:, None]
    rows = np.minimum(time + len(batch) - n, len(batch) - 1)
    return np.where(time < n, np.take_along_axis(batch, rows, axis=0), 0.0), time < n


def _compute_residuals(
    values: np.ndarray, present: np.ndarray, coefs: np.ndarray, has_mean: np.ndarray
):
    """Return the scaled residuals, the estimated mean and the scale factor applied to the residuals.

    Minimizing the residual sum of squares maximizes the likelihood. The filter also runs on a constant regressor
    to estimate the mean by generalized least squares.
    """
    ar, ma = _expand_lag_polynomials(coefs)
    n_chunks = 1 + len(has_mean) * max(len(ar), len(ma), SEASON) // _STATES_PER_BATCH
    chunks = (
        np.array_split(array, n_chunks, axis=-1)
        for array in (values, present, ar, ma, has_mean)
    )
    return tuple(
        np.concatenate(results, axis=-1)
        for results in zip(*map(_compute_kalman_residuals, *chunks))
    )


def _compute_kalman_residuals(
    values: np.ndarray,
    present: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
    has_mean: np.ndarray,
):
    inputs = np.stack([values, present * has_mean], axis=1)
    errors = np.empty_like(inputs)
    variances = np.empty(values.shape)
    for t, (predicted, variance, _) in enumerate(
        kalman_filter(inputs, present, ar, ma)
    ):
        errors[t], variances[t] = inputs[t] - predicted, variance
    errors *= (present / np.sqrt(variances))[:, None]
    log_det = sum(present * np.log(variances))
    series_errors = errors[:, 0]
    constant_errors = errors[:, 1]
    mean = (series_errors * constant_errors).sum(axis=0) / np.where(
        has_mean, (constant_errors**2).sum(axis=0), 1.0
    )
    scale = np.exp(log_det / (2 * present.sum(axis=0)))
    return (series_errors - mean * constant_errors) * scale, mean, scale


def _maximize_likelihood(
    batch: np.ndarray,
    orders: np.ndarray,
    coefs: np.ndarray,
    least_gain: float,
    iterations: int,
) -> np.ndarray:
    """Optimize ``coefs`` in place by Levenberg-Marquardt until the log-likelihood gain is below ``least_gain``.

    Returns the residual sums of squares. MA roots may cross the unit circle, since the optimum often lies on it.
    """
    (values, present), free = _align_series_starts(batch), free_coefficients(orders)
    free, has_mean, n = free[:, :MEAN], free[:, MEAN], counts(batch)

    def evaluate_residuals(columns: np.ndarray, trial_coefs: np.ndarray) -> np.ndarray:
        return _compute_residuals(
            values.take(columns, axis=1),
            present.take(columns, axis=1),
            trial_coefs,
            has_mean[columns],
        )[0].T

    residuals = evaluate_residuals(np.arange(len(orders)), coefs)
    loss = (residuals**2).sum(axis=1)
    damping = np.full(len(orders), 0.03)
    active = np.flatnonzero(free.any(axis=1) & (loss > 0))
    for _ in range(iterations):
        if not active.size:
            break
        model_idx, coef_idx = np.nonzero(free[active])
        jacobian = np.zeros((len(active), MEAN, len(values)))
        perturbed = evaluate_residuals(
            active[model_idx],
            coefs[:, active[model_idx]] + _FINITE_DIFF_STEP * np.eye(MEAN)[:, coef_idx],
        )
        jacobian[model_idx, coef_idx] = (
            np.nan_to_num(perturbed - residuals[active[model_idx]]) / _FINITE_DIFF_STEP
        )
        hessian = jacobian @ jacobian.transpose(0, 2, 1) + (damping * loss)[
            active, None, None
        ] * np.eye(MEAN)
        gradient = jacobian @ residuals[active, :, None]
        step = np.linalg.solve(hessian, gradient)
        trial_coefs = coefs[:, active] - step[:, :, 0].T
        trial_coefs = np.where(
            is_stable(trial_coefs, _AR_FACTORS, _STATIONARITY_LIMIT),
            trial_coefs,
            coefs[:, active],
        )
        trial_residuals = evaluate_residuals(active, trial_coefs)
        reduction = loss[active] - (trial_residuals**2).sum(axis=1)
        predicted_reduction = (step * gradient).sum(axis=(1, 2))
        improved = reduction > 1e-12 * loss[active]
        converged = (
            np.fmax(reduction, predicted_reduction) * n[active] / 2
            < least_gain * loss[active]
        )
        accepted = active[improved]
        coefs[:, accepted], residuals[accepted], loss[accepted] = (
            trial_coefs[:, improved],
            trial_residuals[improved],
            loss[accepted] - reduction[improved],
        )
        damping[active] = np.maximum(
            damping[active] * np.where(reduction > predicted_reduction / 3, 0.4, 5.0),
            1e-6,
        )
        active = active[~converged]
    return loss


def _group_by_seasonal_lags(orders: np.ndarray) -> list[np.ndarray]:
    """Group candidate indices by the number of seasonal lags, which determines the filter's state dimension.

    Candidates with the same lags are adjacent within a group, because the filter skips lags that no column uses.
    """
    sorted_idx = np.lexsort(orders[:, [1, 0, 3, 2]].T)
    seasonal_lags = orders[sorted_idx, 2:4].max(axis=1)
    return [sorted_idx[seasonal_lags == count] for count in np.unique(seasonal_lags)]


def _fit_candidates(
    batch: np.ndarray, orders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's fitted coefficients and AICc. Nearly non-stationary models get an infinite AICc."""
    coefs = np.zeros((MEAN, len(orders)))
    loss = np.zeros(len(orders))
    for group in _group_by_seasonal_lags(orders):
        group_coefs = coefs[:, group]
        loss[group] = _maximize_likelihood(
            batch[:, group], orders[group], group_coefs, least_gain=0.01, iterations=20
        )
        coefs[:, group] = group_coefs
    scores = aicc(loss, counts(batch), orders.sum(axis=1))
    return coefs, np.where(is_stable(coefs, _AR_FACTORS), scores, np.inf)


def _make_invertible(coefs: np.ndarray) -> None:
    """Reflect non-invertible MA roots across the unit circle, in place. The likelihood is unchanged."""
    for factor in FACTORS:
        rows, _, is_ar = factor
        for column in () if is_ar else np.flatnonzero(~is_stable(coefs, [factor], 1.0)):
            ma_coefs = np.trim_zeros(coefs[rows, column], "b")
            roots = np.roots([1, *-ma_coefs])
            ma_coefs[:] = -np.poly(roots / np.maximum(np.abs(roots), 1) ** 2).real[1:]


def _summarize_and_forecast(
    batch: np.ndarray, orders: np.ndarray, coefs: np.ndarray, horizon: int
):
    """Return the mean, innovation variance, log-likelihood, forecasts and impulse response to each future error."""
    (values, present), n, series_idx = (
        _align_series_starts(batch, horizon),
        counts(batch),
        np.arange(len(orders)),
    )
    residuals, mean, scale = _compute_residuals(
        values, present, coefs, orders[:, 4] > 0
    )
    mse = (residuals**2).sum(axis=0) / n
    sigma2 = mse / scale**2
    log_likelihood = -n / 2 * (np.log(2 * np.pi * mse) + 1)
    steps = kalman_filter(
        (values - mean)[:, None],
        present,
        *_expand_lag_polynomials(coefs),
        reach=horizon,
    )
    predicted, variances, gains = map(np.array, zip(*steps))
    responses = np.zeros((horizon, horizon, len(series_idx)))
    for step in range(horizon):
        responses[step, step], responses[step, step + 1 :] = (
            1,
            gains[n + step, : horizon - step - 1, series_idx].T,
        )
        responses[step] *= np.sqrt(sigma2 * variances[n + step, series_idx])
    return (
        mean,
        sigma2,
        log_likelihood,
        mean + predicted[n + np.arange(horizon)[:, None], 0, series_idx],
        responses,
    )


def _is_non_constant(tonnes: np.ndarray) -> np.ndarray:
    rounded = np.round(tonnes, DECIMALS)
    return np.fmax.reduce(rounded) > np.fmin.reduce(rounded)


def likelihood_arima(
    batch: np.ndarray, horizon: int, seasonal: bool = True, max_orders=MAX_ORDERS
) -> dict:
    """Select and fit a model per series; return its ``forecast``, standard errors (``spread``) and ``fit``.

    Series must have no gaps, and seasonal models require two years of observations. A series that is too short,
    or constant after differencing, has no ``fit`` and zero spread: it is forecast by its mean or extrapolated exactly.
    """
    check_max_orders(max_orders)
    scales, n = compute_scales(batch), counts(batch)
    is_linear = (
        (n >= MIN_FIT_LENGTH)
        & _is_non_constant(batch)
        & ~_is_non_constant(np.diff(batch, axis=0))
    )
    differences = Differences(batch / scales, seasonal & (n >= 2 * SEASON), is_linear)
    fit_idx = np.flatnonzero(
        (n >= MIN_FIT_LENGTH) & _is_non_constant(differences.stationary * scales)
    )
    diff_forecast = np.tile(compute_means(differences.stationary), (horizon, 1))
    responses = np.zeros((horizon, *diff_forecast.shape))
    fits = np.full(len(n), None)
    if fit_idx.size:
        stationary, (lower, upper) = differences.stationary[
            :, fit_idx
        ], differences.bounds(max_orders)
        best_orders, coefs = stepwise_search(
            stationary, lower[fit_idx], upper[fit_idx], _fit_candidates
        )
        _maximize_likelihood(
            stationary, best_orders, coefs, least_gain=1e-5, iterations=100
        )
        _make_invertible(coefs)
        *fit_stats, diff_forecast[:, fit_idx], responses[:, :, fit_idx] = (
            _summarize_and_forecast(stationary, best_orders, coefs, horizon)
        )
        lower[fit_idx] = best_orders
        orders, (ar, ma) = differences.full_order(lower), _expand_lag_polynomials(coefs)
        series_stats = zip(fit_idx, *fit_stats, counts(stationary))
        for column, (series_idx, mean, sigma2, log_likelihood, length) in enumerate(
            series_stats
        ):
            p, _, q, seasonal_p, _, seasonal_q = orders[series_idx]
            fits[series_idx] = {
                "arima_order": orders[series_idx].tolist(),
                "mu": mean * scales[series_idx],
                "ar": ar[: p + SEASON * seasonal_p, column].tolist(),
                "ma": ma[: q + SEASON * seasonal_q, column].tolist(),
                "sigma2": sigma2 * scales[series_idx] ** 2,
                "log_lik": log_likelihood - length * np.log(scales[series_idx]),
            }
    variances = sum(
        differences.undone(response, with_past=False) ** 2 for response in responses
    )
    forecast = (differences.undone(diff_forecast) * scales).T
    forecast_std = (np.sqrt(variances) * scales).T
    if not np.isfinite(forecast + forecast_std**2).all():
        raise FloatingPointError("the fitted model is not finite")
    return {"forecast": forecast, "spread": forecast_std, "fit": fits}
