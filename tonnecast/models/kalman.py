"""Kalman filter for stationary ARMA models, with one model per column.

Each model is w(t) = sum of ar(i) w(t - i) + e(t) + sum of ma(i) e(t - i), with unit innovation variance; ``ar`` and
``ma`` have one row per lag. The state holds the predictions of the next few values. When initialized from the
stationary distribution, the state covariance increment has rank one, so the filter tracks a single vector instead
of the full matrix (Morf, Sidhu and Kailath, 1974; Mélard, 1984).
"""

from collections.abc import Iterator

import numpy as np


def _get_nonzero_lags(coefs: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [(lag, row) for lag, row in enumerate(coefs, 1) if row.any()]


def autocovariances(ar: np.ndarray, ma: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute autocovariances for lags 0 to ``max_lag``.

    Uses the Levinson recursion for the AR part, then applies the MA filter.
    """
    ar = ar[: max((lag for lag, _ in _get_nonzero_lags(ar)), default=0)]
    ma = ma[: max((lag for lag, _ in _get_nonzero_lags(ma)), default=0)]
    predictors, variance = [ar], np.ones(ar.shape[1])
    while len(predictors[-1]):
        pacf = predictors[-1][-1]
        lower_coefs = predictors[-1][:-1]
        variance_ratio = 1 - pacf**2
        variance = variance / variance_ratio
        predictors.append((lower_coefs + pacf * lower_coefs[::-1]) / variance_ratio)
    ar_acov = np.empty((max_lag + len(ma) + 1, ar.shape[1]))
    ar_acov[0] = variance
    for lag in range(1, len(ar_acov)):
        predictor = predictors[max(len(ar) - lag, 0)]
        ar_acov[lag] = (predictor * ar_acov[lag - 1 :: -1][: len(predictor)]).sum(
            axis=0
        )

    two_sided = ar_acov[np.abs(np.arange(-len(ma), len(ar_acov)))]
    filtered = two_sided[len(ma) :] + sum(
        row * two_sided[len(ma) - lag : -lag] for lag, row in _get_nonzero_lags(ma)
    )
    return filtered[: max_lag + 1] + sum(
        row * filtered[lag : max_lag + 1 + lag] for lag, row in _get_nonzero_lags(ma)
    )


def kalman_filter(
    values: np.ndarray,
    present: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
    reach: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the predictions, prediction error variance and Kalman gains at each time step.

    ``values`` has shape (time, sequence, model); several sequences can share a model's gains. Sequences must start
    at time 0 and be marked ``present`` until they end, after which the predictions are forecasts. Each step yields
    ``reach`` gains, where gain k is the weight of the current error in the prediction k + 1 steps ahead.
    """
    state_dim = max(len(ar), len(ma), reach)
    ar_terms = _get_nonzero_lags(ar)
    end = len(values) + reach
    covariances = autocovariances(ar, ma, min(state_dim, end - 1))
    variance = covariances[0]
    cross_cov = covariances[1:]
    # The state and covariance increment are sliding windows over this buffer, truncated at the last step needed.
    buffer = np.zeros((values.shape[1] + 1, end, values.shape[2]))
    states, increments = buffer[:-1], buffer[-1]
    increments[: len(cross_cov)] = cross_cov
    for t, (value, is_present) in enumerate(zip(values, present)):
        cross_cov = cross_cov[: end - t - 1]
        gains = cross_cov / variance
        yield states[:, t], variance, gains[:reach]
        if t + state_dim < end:
            next_entry = buffer[:, t + state_dim]
            for lag, row in ar_terms:
                next_entry += row * buffer[:, t + state_dim - lag]
        window = slice(t + 1, t + 1 + state_dim)
        for state, error in zip(states[:, window], (value - states[:, t]) * is_present):
            state += gains * error
        reflection_coef = increments[t] / variance
        increment = increments[window]
        correction = reflection_coef * cross_cov
        cross_cov -= reflection_coef * increment
        increment -= correction
        variance = variance * (1 - reflection_coef**2)
