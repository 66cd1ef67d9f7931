"""Exponential smoothing (ETS) with automatic selection of error, trend and seasonality (Hyndman et al., 2002).

Additive and multiplicative errors share the same state updates but have different likelihoods: the latter assumes
errors proportional to the level. Each model form is evaluated over a parameter grid under both error types. The best
model per error type then has its initial states fitted by maximum likelihood, and the one with lower AICc is selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import product

import numpy as np

from tonnecast.defaults import SEASON
from tonnecast.models.components import (
    aicc,
    reshape_by_year,
    counts,
    estimate_error_std,
    compute_means,
    compute_scales,
    fit_slopes,
    get_time_indices,
)

ERROR_TYPES = ("additive", "multiplicative")
TREND_TYPES = ("none", "additive", "damped")
SEASONAL_TYPES = ("none", "additive", "multiplicative")
_MODEL_FORMS = list(product(TREND_TYPES, SEASONAL_TYPES))

# Smoothing parameter grid. The trend weight is a fraction of alpha and the seasonal weight is a
# fraction of 1 - alpha, which keeps every combination stable.
_LEVEL_WEIGHTS = (0.01, 0.1, 0.2, 0.35, 0.5, 0.7, 0.95)
_TREND_WEIGHTS = {
    "none": (0.0,),
    "additive": (0.0, 0.1, 0.3),
    "damped": (0.0, 0.1, 0.3),
}
_DAMPING = {"none": (1.0,), "additive": (1.0,), "damped": (0.85, 0.97)}
_SEASON_WEIGHTS = {
    "none": (0.0,),
    "additive": (0.0, 0.25),
    "multiplicative": (0.0, 0.25),
}

# Number of parameters and initial states that each component adds to the two for the level.
_TREND_PARAMETER_COUNTS = {"none": 0, "additive": 2, "damped": 3}
_PARAMETER_COUNTS = np.array(
    [
        2 + _TREND_PARAMETER_COUNTS[trend] + SEASON * (season != "none")
        for trend, season in _MODEL_FORMS
    ]
)

# Number of grid cells (candidates times series) evaluated at once, sized to fit in the CPU cache.
_GRID_CELLS = 16_000

# A log costs as much as the rest of a time step, so take it over a product of levels short enough not to underflow.
_LEVELS_PER_LOGARITHM = 6

_NEWTON_STEPS = 2
_STEP_LENGTHS = np.array([0.0, 1.0, 0.4])[:, None]
_FINITE_DIFF_STEP = 1e-4


@dataclass(frozen=True)
class _Models:
    """Smoothing parameters and initial ``states``: level, slope, then the twelve seasonal components.

    The last two axes of each array are (candidate, series).
    """

    alpha: np.ndarray
    beta: np.ndarray
    phi: np.ndarray
    gamma: np.ndarray
    states: np.ndarray

    def picked(self, candidate_idx: np.ndarray, series_idx: np.ndarray) -> "_Models":
        arrays = (getattr(self, field.name) for field in fields(self))
        shape = self.states.shape[1:]
        return _Models(
            *(
                np.broadcast_to(array, array.shape[:-2] + shape)[
                    ..., candidate_idx[None], series_idx
                ]
                for array in arrays
            )
        )


def _estimate_initial_states(batch, trend, season, alpha):
    """Estimate the level, slope and seasonal components just before each series' first month by regression."""
    time = get_time_indices(batch)
    time -= np.nanmin(time, axis=0) - 1
    slope = fit_slopes(batch, 1 if season == "none" else SEASON) * (trend != "none")
    trend_line = compute_means(batch - slope * time) + slope * time
    if season == "multiplicative":
        seasonals = 1 + compute_means(reshape_by_year(batch / trend_line - 1))
        adjusted = reshape_by_year(batch) / seasonals
    else:
        seasonals = compute_means(reshape_by_year(batch - trend_line)) * (
            season != "none"
        )
        adjusted = reshape_by_year(batch) - seasonals
    # The larger alpha is, the fewer early months inform the initial level. Missing months get zero weight.
    powers = np.pad((1 - alpha) ** np.arange(1.0, len(batch) + 1), ((0, 0), (1, 0)))
    weights = powers.take(np.fmax(time, 0).astype(int).T, axis=1).transpose(0, 2, 1)
    detrended = adjusted.reshape(batch.shape) - slope * time
    level = (weights * np.where(np.isnan(detrended), 0.0, detrended)).sum(
        axis=1
    ) / weights.sum(axis=1)
    return level, slope, seasonals


def _list_parameter_combinations(trend, season) -> list[tuple]:
    return list(
        product(
            _LEVEL_WEIGHTS,
            _TREND_WEIGHTS[trend],
            _DAMPING[trend],
            _SEASON_WEIGHTS[season],
        )
    )


def _build_model_grid(batch, trend, season) -> _Models:
    params = np.array(_list_parameter_combinations(trend, season)).T[:, :, None]
    levels, slope, seasonals = _estimate_initial_states(
        batch, trend, season, np.c_[list(_LEVEL_WEIGHTS)]
    )
    level = levels.repeat(params.shape[1] // len(levels), axis=0)
    return _Models(*params, np.array(np.broadcast_arrays(level, slope, *seasonals)))


def _iter_predictions(
    batch, models: _Models, season: str, horizon: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each candidate's prediction and error per month: one step ahead in sample, then over the horizon.

    Both arrays are overwritten at every step. The error is 0 for missing values and meaningless over the horizon.
    """
    level, slope, *seasonals = models.states.copy()
    started = np.logical_or.accumulate(np.isfinite(batch))
    is_multiplicative = season == "multiplicative"
    params = (
        models.alpha,
        models.alpha * models.beta,
        models.gamma * (1 - models.alpha),
        models.phi,
    )
    level_gain, slope_gain, seasonal_gain, phi = (
        np.broadcast_to(param, level.shape).copy() for param in params
    )
    has_trend = slope.any() or models.beta.any()
    is_damped = (models.phi != 1).any()
    missing = _get_missing_indexers(batch)
    not_started = _mask_to_indexers(~started)
    all_started = started.all(axis=1)
    predicted, error, error_buffer, update = np.empty((4, *level.shape))
    for t in range(len(batch) + horizon):
        row_idx = min(t, len(batch) - 1)
        seasonal = seasonals[t % SEASON]
        if has_trend:
            if is_damped:
                slope *= phi
            level += slope
            if not all_started[row_idx]:
                reset_idx = not_started[row_idx]
                level[:, reset_idx], slope[:, reset_idx] = models.states[
                    :2, :, reset_idx
                ]
        (np.multiply if is_multiplicative else np.add)(level, seasonal, out=predicted)
        if t < len(batch):
            _set_to_zero(missing[t], np.subtract(batch[t], predicted, out=error))
            level_error = (
                np.divide(error, seasonal, out=error_buffer)
                if is_multiplicative
                else error
            )
            if season != "none":
                season_error = (
                    np.divide(error, level, out=update) if is_multiplicative else error
                )
                seasonal += np.multiply(seasonal_gain, season_error, out=update)
            level += np.multiply(level_gain, level_error, out=update)
            if has_trend:
                slope += np.multiply(slope_gain, level_error, out=update)
        yield predicted, error


def _compute_predictions(
    batch, models: _Models, season: str, horizon: int = 0
) -> np.ndarray:
    """Collect the predictions from :func:`_iter_predictions` into a single array."""
    predictions = np.empty((len(batch) + horizon, *models.states.shape[1:]))
    for row, (predicted, _) in zip(
        predictions, _iter_predictions(batch, models, season, horizon)
    ):
        row[:] = predicted
    return predictions


def _mask_to_indexers(mask: np.ndarray) -> list[np.ndarray | slice]:
    """Convert each month's mask to a series indexer, using a faster slice when all or none are selected."""
    totals = mask.sum(axis=1).tolist()
    return [
        row.nonzero()[0] if 0 < total < len(row) else slice(total)
        for row, total in zip(mask, totals)
    ]


def _get_missing_indexers(batch) -> list[np.ndarray | slice]:
    """Return an indexer per month that selects the series with a missing value."""
    return _mask_to_indexers(~np.isfinite(batch))


def _set_to_zero(series_idx: np.ndarray | slice, values: np.ndarray) -> np.ndarray:
    values[:, series_idx] = 0.0
    return values


def _iter_residuals(
    batch, predictions: np.ndarray, error_type: str
) -> Iterator[np.ndarray]:
    """Iterate over the residuals whose sum of squares determines the likelihood.

    Relative errors are scaled by the geometric mean level. Residuals are produced one month at a time so that
    the working set fits in the CPU cache.
    """
    steps = list(zip(batch, predictions, _get_missing_indexers(batch)))
    if error_type == "additive":
        return (
            _set_to_zero(missing, actual - level) for actual, level, missing in steps
        )
    scale = np.exp(
        sum(_set_to_zero(missing, np.log(level)) for _, level, missing in steps)
        / counts(batch)
    )
    return (
        _set_to_zero(missing, (actual - level) / level * scale)
        for actual, level, missing in steps
    )


def _compute_losses(batch, predictions: np.ndarray, error_type: str) -> np.ndarray:
    losses = sum(
        residual**2 for residual in _iter_residuals(batch, predictions, error_type)
    )
    return np.where(
        np.isfinite(losses + predictions[len(batch) :].sum(axis=0)), losses, np.inf
    )


def _compute_grid_losses(batch, grid: _Models, season: str, horizon: int) -> np.ndarray:
    """Compute the losses of :func:`_compute_losses` for both error types incrementally, without storing predictions."""
    losses = additive_loss, relative_loss = np.zeros(
        (len(ERROR_TYPES), *grid.states.shape[1:])
    )
    (level_product, min_level), log_sum = np.ones_like(losses), np.zeros_like(
        additive_loss
    )
    steps = _iter_predictions(batch, grid, season, horizon)
    for t, (missing, (predicted, error)) in enumerate(
        zip(_get_missing_indexers(batch), steps), 1
    ):
        predicted[:, missing] = 1.0
        level_product *= predicted
        np.minimum(min_level, predicted, out=min_level)
        relative_loss += np.square(
            np.divide(error, predicted, out=predicted), out=predicted
        )
        additive_loss += np.square(error, out=error)
        if t % _LEVELS_PER_LOGARITHM == 0 or t == len(batch):
            log_sum += np.log(np.abs(level_product))
            level_product.fill(1.0)
    relative_loss *= np.where(
        min_level > 0, np.exp(2 * log_sum / counts(batch)), np.nan
    )
    return np.where(
        np.isfinite(losses + sum(predicted for predicted, _ in steps)), losses, np.inf
    )


def _search_grid(
    batch, trend: str, season: str, horizon: int
) -> Iterator[tuple[np.ndarray, _Models]]:
    """Yield each series' minimum loss and best candidate for each error type."""
    results = [[] for _ in ERROR_TYPES]
    chunk_size = _GRID_CELLS // len(_list_parameter_combinations(trend, season))
    for chunk in np.split(batch, range(chunk_size, batch.shape[1], chunk_size), axis=1):
        grid = _build_model_grid(chunk, trend, season)
        for chunk_results, losses in zip(
            results,
            _compute_grid_losses(np.ascontiguousarray(chunk), grid, season, horizon),
        ):
            best = grid.picked(losses.argmin(axis=0), np.arange(chunk.shape[1]))
            chunk_results.append((losses.min(axis=0), *vars(best).values()))
    for chunk_results in results:
        min_losses, *best = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunk_results)
        )
        yield min_losses, _Models(*best)


def _fit_initial_states(
    batch, model: _Models, error_type: str, trend: str, season: str
) -> _Models:
    """Fit the initial states by Gauss-Newton.

    One step is exact for fully additive models, and no step increases the loss.
    """
    free = np.flatnonzero([True, trend != "none", *[season != "none"] * SEASON])
    directions = np.eye(len(model.states))[:, free]
    series_idx = np.arange(batch.shape[1])
    perturbations = _FINITE_DIFF_STEP * np.pad(directions, ((0, 0), (1, 0)))[:, :, None]
    for _ in range(_NEWTON_STEPS if "multiplicative" in (error_type, season) else 1):
        perturbed = _compute_predictions(
            batch, replace(model, states=model.states + perturbations), season
        )
        residuals = np.array(list(_iter_residuals(batch, perturbed, error_type)))
        residuals = np.where(np.isfinite(residuals), residuals, 0.0).transpose(2, 1, 0)
        jacobian = (residuals[:, 1:] - residuals[:, :1]) / _FINITE_DIFF_STEP
        hessian = jacobian @ jacobian.transpose(0, 2, 1)
        # Level and seasonal states are only identified up to a constant; the ridge term keeps that constant fixed.
        hessian += (
            1e-6 * (1 + hessian.max(axis=(1, 2), keepdims=True)) * np.eye(len(free))
        )
        step = (
            directions
            @ np.linalg.solve(hessian, jacobian @ residuals[:, 0, :, None])[:, :, 0].T
        )
        candidates = replace(
            model, states=model.states - _STEP_LENGTHS * np.nan_to_num(step)[:, None]
        )
        model = candidates.picked(
            _compute_losses(
                batch, _compute_predictions(batch, candidates, season), error_type
            ).argmin(axis=0),
            series_idx,
        )
    return model


def _compute_forecast_std(
    batch,
    model: _Models,
    predictions: np.ndarray,
    error_type: str,
    season: str,
    n_params: int,
) -> np.ndarray:
    """Compute each step's standard deviation from its own error and propagated earlier errors, to first order."""
    fitted = predictions[: len(batch)]
    forecast = predictions[len(batch) :]
    fitted_scale, forecast_scale = (
        (fitted, np.abs(forecast))
        if error_type == "multiplicative"
        else (1.0, np.ones_like(forecast))
    )
    sigma = estimate_error_std(
        np.nansum(((batch - fitted) / fitted_scale) ** 2, axis=0),
        counts(batch) - n_params + 1,
    )
    (alpha,), (beta,), (phi,), (gamma,) = (
        model.alpha,
        model.beta,
        model.phi,
        model.gamma,
    )
    seasonals = model.states[2 + np.arange(len(forecast)) % SEASON, 0]
    factors = seasonals if season == "multiplicative" else np.ones_like(seasonals)
    variances, damping_sum = forecast_scale**2, 0.0
    for lag in range(1, len(forecast)):
        damping_sum += phi**lag
        response = alpha * (1 + beta * damping_sum) + gamma * (1 - alpha) * (
            lag % SEASON == 0
        )
        variances[lag:] += (
            response * forecast_scale[:-lag] * factors[lag:] / factors[:-lag]
        ) ** 2
    return sigma * np.sqrt(variances)


def _select_and_forecast(batch: np.ndarray, horizon: int) -> dict:
    scales, n = compute_scales(batch), counts(batch)
    batch, is_positive = batch / scales, np.nanmin(batch, axis=0) > 0
    allowed = {
        "none": n > 0,
        "additive": n >= 2 * SEASON,
        "multiplicative": (n >= 2 * SEASON) & is_positive,
    }
    scores = np.full((len(ERROR_TYPES), len(_MODEL_FORMS), len(n)), np.inf)
    best_models = {}
    for form_idx, (trend, season) in enumerate(_MODEL_FORMS):
        if (eligible := allowed[season]).any():
            for error_idx, (losses, best) in enumerate(
                _search_grid(batch[:, eligible], trend, season, horizon)
            ):
                (
                    scores[error_idx, form_idx, eligible],
                    best_models[error_idx, form_idx],
                ) = (aicc(losses, n[eligible], _PARAMETER_COUNTS[form_idx]), best)

    best_scores = np.full(len(n), np.inf)
    model_types = np.empty((len(n), 3), object)
    forecast, forecast_std = np.zeros((2, horizon, len(n)))
    for (error_idx, form_idx), models in sorted(best_models.items()):
        error_type, (trend, season) = ERROR_TYPES[error_idx], _MODEL_FORMS[form_idx]
        selected = (scores[error_idx].argmin(axis=0) == form_idx) & (
            is_positive | (error_type == "additive")
        )
        if not (model_idx := np.flatnonzero(selected[allowed[season]])).size:
            continue
        subset = batch[:, selected]
        model = _fit_initial_states(
            subset,
            models.picked(np.zeros_like(model_idx), model_idx),
            error_type,
            trend,
            season,
        )
        predictions = _compute_predictions(subset, model, season, horizon)
        score = aicc(
            _compute_losses(subset, predictions, error_type)[0],
            n[selected],
            _PARAMETER_COUNTS[form_idx],
        )
        improved = (score < best_scores[selected] - 1e-6) | (error_type == "additive")
        update_idx = np.flatnonzero(selected)[improved]
        best_scores[update_idx], model_types[update_idx], forecast[:, update_idx] = (
            score[improved],
            (error_type, trend, season),
            predictions[len(batch) :, 0, improved],
        )
        forecast_std[:, update_idx] = _compute_forecast_std(
            subset,
            model,
            predictions[:, 0],
            error_type,
            season,
            _PARAMETER_COUNTS[form_idx],
        )[:, improved]
    error_types, trends, seasons = model_types.T
    components = {"errors": error_types, "trend": trends, "season": seasons}
    return {
        "forecast": (forecast * scales).T,
        "spread": (forecast_std * scales).T,
        **components,
    }


def auto_smoothing(batch: np.ndarray, horizon: int) -> dict:
    """Select each series' ``errors``, ``trend`` and ``season`` by AICc; return them with ``forecast`` and ``spread``.

    A missing month advances the states without an error correction, so seasons stay aligned across gaps.
    Seasonal models require two years of observations, and multiplicative components require all to be positive.
    """
    # Gaps and late starts need extra work. Sorting by observation count keeps them out of most grid chunks.
    order = counts(batch).argsort(kind="stable")
    return {
        name: rows[order.argsort()]
        for name, rows in _select_and_forecast(
            batch.take(order, axis=1), horizon
        ).items()
    }
