"""The dynamic optimized theta method (Fiorucci et al., 2016)."""

import numpy as np

from tonnecast.defaults import SEASON
from tonnecast.models.components import (
    reshape_by_year,
    counts,
    estimate_error_std,
    compute_means,
    seasonal_strength,
    compute_scales,
    fit_slopes,
    get_time_indices,
)

# Three years of pure noise reach this seasonal strength about 5% of the time.
_SEASONALITY_THRESHOLD = 0.3

# Search grid for the smoothing parameter alpha, and bounds for the trend weight, 1 - 1/theta.
_ALPHAS = np.linspace(0.1, 0.99, 12)[:, None]
_TREND_WEIGHT_RANGE = (0.0, 1.0)
_MIN_TREND_LENGTH = 6

# Number of series per grid search chunk, sized to fit in the CPU cache.
_SERIES_PER_SEARCH = 300


def _estimate_seasonality(batch):
    """Estimate seasonality per calendar month: multiplicative factors for positive series, otherwise additive terms."""
    trend = fit_slopes(batch, SEASON) * get_time_indices(batch)
    trend_line = compute_means(batch - trend) + trend
    is_seasonal = seasonal_strength(batch) > _SEASONALITY_THRESHOLD
    is_positive = (np.nanmin(batch, axis=0) > 0) & (np.nanmin(trend_line, axis=0) > 0)
    factors = 1 + compute_means(
        reshape_by_year(batch / np.where(is_positive, trend_line, 1.0) - 1)
    )
    terms = compute_means(reshape_by_year(batch - trend_line))
    return np.where(is_seasonal & is_positive, factors, 1.0), np.where(
        is_seasonal & ~is_positive, terms, 0.0
    )


def _interpolate_gaps(batch):
    """Fill the gaps between a series' values with straight lines."""
    filled = batch.copy()
    months = np.arange(len(batch))
    present = np.isfinite(batch)
    n_segments = present[0] + (present[1:] & ~present[:-1]).sum(axis=0)
    filled[~present] = np.nan
    for series_idx in np.flatnonzero(n_segments != 1):
        observed = months[present[:, series_idx]]
        filled[:, series_idx] = np.interp(
            months, observed, batch[observed, series_idx], left=np.nan, right=np.nan
        )
    return filled


def _iter_predictions(batch, alpha, initial_level, trend_weight):
    """Yield each month's prediction. After the last observation, predictions are fed back as actuals.

    The level is smoothed exponentially, and the expanding-window regression line is updated
    every month, which is what makes the method dynamic.
    """
    level, mean, slope = initial_level, 0.0, 0.0
    n_seen = np.zeros(batch.shape[1], int)
    powers = (1 - alpha[..., None]) ** np.arange(float(len(batch)))
    offsets = len(batch) * np.arange(alpha.size).reshape(alpha.shape)
    for actual in batch:
        intercept = mean - slope * (n_seen + 1) / 2
        decay = powers.take(offsets + n_seen)
        predicted = level + trend_weight * (
            decay * intercept + (1 - decay * (1 - alpha)) / alpha * slope
        )
        yield predicted
        started = np.isfinite(actual) | (n_seen > 0)
        value = np.where(np.isfinite(actual), actual, predicted)
        n_seen = n_seen + started
        n = np.maximum(n_seen, 1)
        slope = ((n - 2) * slope + 6 * (value - mean) / n) / (n + 1) * (n_seen > 1)
        mean = mean + (value - mean) / n * started
        level = level + alpha * (value - level)


def _iter_levels(batch, alpha, level):
    """Yield the same values as :func:`_iter_predictions` with zero trend weight, skipping the regression."""
    for actual in batch:
        yield level
        level = level + alpha * (np.where(np.isfinite(actual), actual, level) - level)


def _get_scoring_mask(batch):
    """Return a mask of the observations to score.

    The first two initialize the regression line, so they are excluded unless the series is too short.
    """
    present = np.isfinite(batch)
    return present & (present.cumsum(axis=0) > 2 * (counts(batch) >= _MIN_TREND_LENGTH))


def _fit_parameters(batch, filled):
    """Fit alpha, the initial level and the trend weight by least squares; ``filled`` is the interpolated batch.

    For a given alpha, the predictions are linear in the other two parameters, so three passes per alpha
    determine them. Short series are fitted without a trend.
    """
    zero = np.zeros((len(_ALPHAS), batch.shape[1]))
    runs = (
        _iter_levels(filled, _ALPHAS, zero),
        _iter_levels(filled, _ALPHAS, zero + 1),
        _iter_predictions(filled, _ALPHAS, zero, 1),
    )
    base, with_level, with_trend = (np.array(list(run)) for run in runs)
    scoring_mask = _get_scoring_mask(batch)[:, None]
    can_fit_trend = counts(batch) >= _MIN_TREND_LENGTH
    residuals = np.where(scoring_mask, batch[:, None] - base, 0.0)
    level = (with_level - base) * scoring_mask
    trend = (with_trend - base) * scoring_mask * can_fit_trend

    def fit_coefficient(x, y):
        return (x * y).sum(axis=0) / np.maximum((x * x).sum(axis=0), 1e-18)

    orthogonal_trend = trend - level * fit_coefficient(level, trend)
    trend_weight = np.clip(
        fit_coefficient(orthogonal_trend, residuals), *_TREND_WEIGHT_RANGE
    )
    initial_level = fit_coefficient(level, residuals - trend_weight * trend)
    best_idx = (
        ((residuals - trend_weight * trend - initial_level * level) ** 2)
        .sum(axis=0)
        .argmin(axis=0)
    )
    series_idx = np.arange(batch.shape[1])
    return (
        _ALPHAS[best_idx, 0],
        initial_level[best_idx, series_idx],
        trend_weight[best_idx, series_idx],
    )


def dynamic_theta(batch: np.ndarray, horizon: int) -> dict:
    """Return each series' ``forecast`` and standard errors (``spread``), adjusting for seasonality where detected."""
    scales = compute_scales(batch)
    factors, terms = _estimate_seasonality(batch / scales)
    adjusted = ((reshape_by_year(batch / scales) - terms) / factors).reshape(
        batch.shape
    )
    extended = np.pad(
        _interpolate_gaps(adjusted), ((0, horizon), (0, 0)), constant_values=np.nan
    )
    split_idx = range(_SERIES_PER_SEARCH, batch.shape[1], _SERIES_PER_SEARCH)
    chunks = (
        np.split(array, split_idx, axis=1)
        for array in (adjusted, extended[: len(batch)])
    )
    alpha, initial_level, trend_weight = np.hstack(list(map(_fit_parameters, *chunks)))
    fitted, forecast = np.split(
        np.array(list(_iter_predictions(extended, alpha, initial_level, trend_weight))),
        [len(batch)],
    )
    steps = np.arange(horizon)
    months = steps % SEASON

    residuals = np.where(_get_scoring_mask(adjusted), adjusted - fitted, np.nan)
    n_params = (
        1
        + (trend_weight > 0)
        + (SEASON - 1) * ((factors != 1) | (terms != 0)).any(axis=0)
    )
    sigma = estimate_error_std(
        np.nansum(residuals**2, axis=0), counts(residuals) - n_params
    )
    forecast_std = sigma * np.sqrt(1 + steps[:, None] * alpha**2) * factors[months]
    return {
        "forecast": ((forecast * factors[months] + terms[months]) * scales).T,
        "spread": (forecast_std * scales).T,
    }
