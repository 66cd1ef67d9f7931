"""Tests for the statistical models on synthetic series with known future values."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tonnecast.models import smoothing
from tonnecast.models.seasonal_naive import seasonal_naive
from tonnecast.models.smoothing import auto_smoothing
from tonnecast.models.theta import dynamic_theta

MONTHS = np.arange(38)
SEASONAL_WAVE = 20 * np.sin(2 * np.pi * MONTHS / 12)
hypothesis_settings = settings(
    max_examples=30, deadline=None, derandomize=True, database=None
)


def run(model, *series, horizon=2) -> dict:
    padded_length = -(-max(map(len, series)) // 12) * 12
    columns = [
        np.r_[np.full(padded_length - len(values), np.nan), values] for values in series
    ]
    with np.errstate(all="ignore"):
        return model(np.column_stack(columns), horizon=horizon)


@pytest.mark.parametrize("model", [auto_smoothing])
@hypothesis_settings
@given(
    slope=st.floats(-2, 5),
    pattern=st.lists(st.floats(-50, 50), min_size=12, max_size=12),
)
def test_extrapolates_linear_trend_with_yearly_seasonality(model, slope, pattern):
    values = (200 + slope * MONTHS + np.resize(pattern, 38)).round(5)
    assert run(model, values[:36])["forecast"][0] == pytest.approx(
        values[36:], rel=1e-4
    )


@pytest.mark.parametrize("model", [dynamic_theta])
@hypothesis_settings
@given(start=st.floats(200, 1e4), slope=st.floats(-5, 5), length=st.integers(24, 36))
def test_extrapolates_linear_trend(model, start, slope, length):
    values = (start + slope * MONTHS).round(5)
    assert run(model, values[36 - length : 36])["forecast"][0] == pytest.approx(
        values[36:], rel=1e-4
    )


@pytest.mark.parametrize("model", [auto_smoothing, dynamic_theta])
def test_seasonality_repeats_beyond_one_year(model):
    values = 100 + np.resize(SEASONAL_WAVE[:12], 51)
    assert run(model, values[:36], horizon=15)["forecast"][0] == pytest.approx(
        values[36:], rel=1e-6
    )


@pytest.mark.parametrize("model", [auto_smoothing, dynamic_theta])
def test_missing_values_do_not_shift_seasonality(model):
    values = 100 + SEASONAL_WAVE
    values_with_gaps = np.where(np.isin(MONTHS, [5, 18, 19, 35]), np.nan, values)
    assert run(model, values_with_gaps[:36])["forecast"][0] == pytest.approx(
        values[36:], rel=1e-3
    )


@pytest.mark.parametrize("model", [auto_smoothing, dynamic_theta])
def test_sparse_series_forecast_is_bounded(model):
    values = np.full(36, np.nan)
    values[[0, 3, 10, 16, 18, 27]] = 1, -1, 1, 1, 1, -1
    assert np.abs(run(model, values)["forecast"]).max() < 3


def test_smoothing_reports_selected_components():
    growing = (100 + 5 * MONTHS) * (1 + SEASONAL_WAVE / 50)
    fitted = run(auto_smoothing, growing[:36], growing[13:36], growing[:36] - 150)
    assert (fitted["trend"][0], *fitted["season"]) == (
        "additive",
        "multiplicative",
        "none",
        "additive",
    )


def test_smoothing_distinguishes_multiplicative_from_additive_errors():
    noise = np.random.default_rng(3).normal(size=(60, 48))
    trend = 20 + 10 * np.arange(48)
    for series, error_type in (
        (trend * (1 + 0.1 * noise), "multiplicative"),
        (trend + 5 * noise, "additive"),
    ):
        assert np.mean(run(auto_smoothing, *series)["errors"] == error_type) > 0.9


@pytest.mark.parametrize("error", smoothing.ERROR_TYPES)
def test_fitted_initial_states_maximize_likelihood(error):
    batch = np.c_[
        (1 + MONTHS / 20 + SEASONAL_WAVE / 50)
        * np.random.default_rng(1).normal(1, 0.05, 38)
    ][:36]
    initial = smoothing._build_model_grid(batch, "additive", "additive").picked(
        np.array([15]), np.array([0])
    )
    fitted = smoothing._fit_initial_states(
        batch, initial, error, "additive", "additive"
    )
    perturbed = replace(
        fitted,
        states=fitted.states + 0.01 * np.hstack([np.eye(14), -np.eye(14)])[:, :, None],
    )
    initial_loss, fitted_loss, perturbed_losses = (
        smoothing._compute_losses(
            batch, smoothing._compute_predictions(batch, model, "additive"), error
        )
        for model in (initial, fitted, perturbed)
    )
    assert fitted_loss < initial_loss and (fitted_loss < perturbed_losses).all()


@pytest.mark.parametrize("model", [auto_smoothing, dynamic_theta, seasonal_naive])
def test_prediction_intervals_are_calibrated_on_noisy_random_walks(model):
    rng = np.random.default_rng(4)
    series = (
        200 + rng.normal(0, 2, (300, 75)).cumsum(axis=1) + rng.normal(0, 3, (300, 75))
    )
    fitted = run(model, *series[:, :72], horizon=3)
    covered = np.abs(fitted["forecast"] - series[:, 72:]) <= 1.2816 * fitted["spread"]
    assert covered.mean(axis=0) == pytest.approx([0.8] * 3, abs=0.1)


@pytest.mark.parametrize("error", smoothing.ERROR_TYPES)
def test_smoothing_losses_are_computed_without_copying_predictions(error):
    batch = np.full((36, 100), 3.0)
    predictions = np.full((36, 80, 100), 2.0)
    batch[5] = np.nan
    tracemalloc.start()
    try:
        losses, (_, peak_bytes) = (
            smoothing._compute_losses(batch, predictions, error),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert losses == pytest.approx(35) and peak_bytes < predictions.nbytes / 2


def ragged_batch(count: int) -> np.ndarray:
    """Generate seasonal series with gaps and staggered starts; every tenth has negative values (product returns)."""
    rng = np.random.default_rng(5)
    batch = (2 + SEASONAL_WAVE[:36, None] / 20) * rng.lognormal(
        0, 0.4, (36, count)
    ) - 2 * (np.arange(count) % 10 == 0)
    batch[
        (rng.random(batch.shape) < 0.05)
        | (MONTHS[:36, None] < rng.integers(0, 8, count))
    ] = np.nan
    return batch


@pytest.mark.parametrize("season", smoothing.SEASONAL_TYPES)
def test_incremental_grid_losses_match_losses_from_full_predictions(season):
    batch = ragged_batch(40)
    with np.errstate(all="ignore"):
        grid = smoothing._build_model_grid(batch, "damped", season)
        predictions = smoothing._compute_predictions(batch, grid, season, 2)
        expected = [
            smoothing._compute_losses(batch, predictions, error)
            for error in smoothing.ERROR_TYPES
        ]
        np.testing.assert_allclose(
            smoothing._compute_grid_losses(batch, grid, season, 2), expected, rtol=1e-12
        )


@pytest.mark.parametrize("model", [auto_smoothing, dynamic_theta])
def test_chunked_search_bounds_memory_without_changing_forecasts(model):
    series = ragged_batch(2_000).T
    tracemalloc.start()
    try:
        full_result, (_, peak_bytes) = (
            run(model, *series),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * series.nbytes
    assert full_result["forecast"][::97] == pytest.approx(
        run(model, *series[::97])["forecast"]
    )
