"""Trend, seasonality and goodness-of-fit helpers shared by the statistical models."""

import numpy as np

from tonnecast.defaults import SEASON

# Errors below this fraction of a series' scale are floating-point noise and must not affect model selection.
EPSILON = 1e-9

# Fallback error standard deviation, relative to scale, for series too short to estimate one.
DEFAULT_ERROR_STD = 0.5


def counts(batch: np.ndarray) -> np.ndarray:
    return np.isfinite(batch).sum(axis=0)


def compute_means(batch: np.ndarray) -> np.ndarray:
    """Return each series' mean over its observed months, or 0 if there are none."""
    return np.nansum(batch, axis=0) / np.maximum(counts(batch), 1)


def compute_scales(batch: np.ndarray) -> np.ndarray:
    """Return a positive scale for each series: its mean absolute value, or 1 if that is zero."""
    mean_abs = compute_means(np.abs(batch))
    return np.where(mean_abs > 0, mean_abs, 1.0)


def reshape_by_year(batch: np.ndarray, period: int = SEASON) -> np.ndarray:
    return batch.reshape(-1, period, batch.shape[-1])


def get_time_indices(batch: np.ndarray) -> np.ndarray:
    """Return the row index of each observed month, with NaN for missing months."""
    return np.where(np.isfinite(batch), np.arange(len(batch))[:, None], np.nan)


def fit_slopes(batch: np.ndarray, period: int = 1) -> np.ndarray:
    """Fit least-squares slopes with a separate intercept for each month of the seasonal ``period``."""
    time = reshape_by_year(get_time_indices(batch), period)
    values = reshape_by_year(batch, period)
    time = time - compute_means(time)
    sum_squares = np.nansum(time * time, axis=(0, 1))
    return np.nansum(time * values, axis=(0, 1)) / np.where(
        sum_squares > 0, sum_squares, 1.0
    )


def seasonal_strength(batch: np.ndarray) -> np.ndarray:
    """Return the fraction of detrended variance explained by yearly seasonality.

    The result is adjusted for the eleven seasonal parameters, so noise scores about 0. It is 0 for
    series with less than two years of data or no variance.
    """
    n_obs = counts(batch)

    def residual_variance(period: int) -> np.ndarray:
        detrended = reshape_by_year(
            batch - fit_slopes(batch, period) * get_time_indices(batch), period
        )
        return np.nansum(
            (detrended - compute_means(detrended)) ** 2, axis=(0, 1)
        ) / np.maximum(n_obs - period - 1, 1)

    baseline_variance = residual_variance(1)
    is_valid = (n_obs >= 2 * SEASON) & (
        baseline_variance > (EPSILON * compute_scales(batch)) ** 2
    )
    return np.where(
        is_valid,
        1 - residual_variance(SEASON) / np.where(is_valid, baseline_variance, 1.0),
        0.0,
    )


def aicc(sse: np.ndarray, n_obs: np.ndarray, n_params) -> np.ndarray:
    """Return the corrected Akaike information criterion of fits to unit-scaled series, or inf if too short."""
    k = n_params + 1
    dof = n_obs - k - 1
    deviance = n_obs * np.log(np.maximum(sse / np.maximum(n_obs, 1), EPSILON**2))
    return np.where(
        (dof > 0) & np.isfinite(deviance),
        deviance + 2 * k * n_obs / np.maximum(dof, 1),
        np.inf,
    )


def estimate_error_std(sse: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Estimate a unit-scaled series' error standard deviation from its sum of squared errors and degrees of freedom."""
    return np.where(dof > 0, np.sqrt(sse / np.maximum(dof, 1)), DEFAULT_ERROR_STD)
