"""Tests for exact-likelihood ARIMA against a dense Gaussian reference implementation and held-out sales."""

import numpy as np
import pytest

from tests.support import assert_same_rows, target_series, values_through_month
from tests.test_models import MONTHS, SEASONAL_WAVE, run
from tonnecast.models.kalman import autocovariances
from tonnecast.models.likelihood_arima import likelihood_arima
from tonnecast.operators import per_series
from tonnecast.plans import arima
from tonnecast.sources.experiment import Experiment


def covariance_matrix(ar, ma, length: int) -> np.ndarray:
    """Build the ARMA covariance matrix from the stationary state covariance, computed by the doubling algorithm."""
    state_dim = max(len(ar), len(ma) + 1)
    transition = np.eye(state_dim, k=1)
    loading = np.r_[1, ma, np.zeros(state_dim - len(ma) - 1)]
    transition[: len(ar), 0] = ar
    state_cov = np.outer(loading, loading)
    power = transition
    for _ in range(22):
        state_cov = state_cov + power @ state_cov @ power.T
        power = power @ power
    cov_by_lag = [state_cov[:, 0]]
    for _ in range(length):
        cov_by_lag.append(transition @ cov_by_lag[-1])
    return np.array(cov_by_lag)[
        np.abs(np.subtract.outer(range(length), range(length))), 0
    ]


def differencing_matrix(order, length: int) -> np.ndarray:
    matrix = np.diff(np.eye(length), order[1], axis=0)
    return matrix[12:] - matrix[:-12] if order[4] else matrix


def log_density(values, fit, ar, ma) -> float:
    centred = differencing_matrix(fit.arima_order, len(values)) @ values - fit.mu
    covariance = fit.sigma2 * covariance_matrix(ar, ma, len(centred))
    return (
        -(
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + centred @ np.linalg.solve(covariance, centred)
        )
        / 2
    )


def two_step_forecast(values, fit) -> tuple[float, float]:
    """Return the two-step forecast mean and standard deviation by conditioning the joint Gaussian on `values`."""
    diff_matrix = differencing_matrix(fit.arima_order, len(values) + 2)
    joint_cov = fit.sigma2 * covariance_matrix(fit.ar, fit.ma, len(diff_matrix))
    weights = np.linalg.solve(joint_cov[:-2, :-2], joint_cov[:-2, -2:]).T
    future_diffs = fit.mu + weights @ (diff_matrix[:-2, :-2] @ values - fit.mu)
    inverse_diff = np.array([-diff_matrix[-1, -2], 1])
    cov = joint_cov[-2:, -2:] - weights @ joint_cov[:-2, -2:]
    return inverse_diff @ (future_diffs - diff_matrix[-2:, :-2] @ values), np.sqrt(
        inverse_diff @ cov @ inverse_diff
    )


def perturb_coefficients(coefs, order: int, seasonal_order: int, sign: int):
    """Yield the expanded lag polynomial coefficients with each parameter perturbed by +/-0.01."""
    polynomial = np.r_[1, sign * np.array(coefs)]
    lags = np.arange(len(polynomial))
    for lag in [*range(1, order + 1), *range(12, 12 * seasonal_order + 1, 12)]:
        for delta in (-0.01, 0.01):
            perturbed = polynomial + delta * (lags == lag)
            yield sign * np.convolve(
                perturbed[: order + 1],
                (perturbed * (lags % 12 == 0))[: 12 * seasonal_order + 1],
            )[1:]


@pytest.fixture(scope="module")
def fits(spark, sample_data) -> list[tuple]:
    series = target_series(sample_data)
    return [
        (row, series[row.product_id])
        for row in arima.arima_likelihood_intervals(spark, sample_data).collect()
    ]


def test_autocovariances_match_arma_closed_form():
    # For AR 0.5 and MA 0.4, the variance is (1 + 2 * 0.2 + 0.16) / 0.75 and lag-1 autocovariance is (1.2 * 0.9) / 0.75.
    assert autocovariances(np.c_[[0.5]], np.c_[[0.4]], 2)[:, 0] == pytest.approx(
        [2.08, 1.44, 0.72]
    )


def test_likelihood_forecast_and_interval_match_dense_reference(fits):
    assert any(
        fit.arima_order and fit.arima_order[3] + fit.arima_order[5] for fit, _ in fits
    )
    for fit, sales in fits:
        values = np.array(values_through_month(sales))
        assert fit.n_obs == len(values) and np.isfinite(fit.tn)
        if fit.arima_order:
            assert np.less_equal(
                fit.arima_order,
                [3, 2, 3, 2, 1, 2] if len(values) >= 24 else [3, 2, 3, 0, 0, 0],
            ).all()
            assert fit.log_lik == pytest.approx(
                log_density(values, fit, fit.ar, fit.ma), abs=1e-4
            )
            mean, std = two_step_forecast(values, fit)
            interval = mean + 1.959964 * std * np.r_[-1, 0, 1]
            assert [fit.low, fit.tn, fit.high] == pytest.approx(
                interval, abs=1e-5 * std
            )


def test_fitted_coefficients_are_local_likelihood_maxima(fits):
    gains = []
    for fit, sales in fits:
        if fit.ar or fit.ma:
            (p, _, q, seasonal_p, _, seasonal_q), values = fit.arima_order, np.array(
                values_through_month(sales)
            )
            perturbed = [
                (ar, fit.ma) for ar in perturb_coefficients(fit.ar, p, seasonal_p, -1)
            ]
            perturbed += [
                (fit.ar, ma) for ma in perturb_coefficients(fit.ma, q, seasonal_q, 1)
            ]
            with np.errstate(all="ignore"):
                gains.append(
                    np.nanmax([log_density(values, fit, *coefs) for coefs in perturbed])
                    - fit.log_lik
                )
    assert len(gains) > 100 and np.mean(np.less(gains, 0.01)) > 0.98


def test_prediction_intervals_cover_most_held_out_sales(fits):
    covered = [
        fit.low <= sales[202002] <= fit.high
        for fit, sales in fits
        if fit.arima_order and 202002 in sales
    ]
    assert len(covered) >= 300 and 0.85 < np.mean(covered) < 0.99


def test_short_and_deterministic_series_are_forecast_without_fitting():
    deterministic = (100 + MONTHS + SEASONAL_WAVE).round(5)
    fitted = run(
        likelihood_arima,
        deterministic[:36],
        [7.0] * 30,
        [1.0, 2.0, 9.0],
        [0.0],
        range(6),
    )
    assert fitted["forecast"][:, 1] == pytest.approx(
        [deterministic[37], 7, 4, 0, 7]
    ) and not any(fitted["fit"])


def test_batched_series_are_fitted_independently():
    rng = np.random.default_rng(5)
    series = [
        (60 + SEASONAL_WAVE * (n % 2) + rng.normal(0, 5, 38))[: 25 + 2 * n]
        for n in range(6)
    ]
    unbatched = [
        run(likelihood_arima, values, horizon=14)["spread"][0] for values in series
    ]
    assert run(likelihood_arima, *series, horizon=14)["spread"] == pytest.approx(
        np.array(unbatched), rel=1e-5
    )


def test_thousands_of_series_are_fitted_in_one_batch(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(
        per_series,
        "likelihood_arima",
        lambda batch, horizon: {"forecast": batch.T * batch.shape[1]},
    )
    series_df = spark.range(3_000, numPartitions=1).selectExpr(
        "id", "array_repeat(1D, 36) AS history"
    )
    assert per_series.forecast_arima_intervals(series_df).select(
        "tn"
    ).distinct().collect() == [(3_000,)]


def test_two_pass_job_supports_exact_likelihood(spark, awkward_data):
    expected_df = arima.arima_likelihood_intervals(spark, awkward_data).selectExpr(
        "product_id", "greatest(tn, 0D)"
    )
    two_pass_df = arima.arima_two_pass_job(spark, awkward_data, exact=True).filter(
        "n_obs > 0"
    )
    assert_same_rows(two_pass_df.select("product_id", "tn"), expected_df, 1e-5)


def test_edge_case_forecasts_are_finite_and_failures_are_reported(
    spark, awkward_data, tmp_path, monkeypatch
):
    series = target_series(awkward_data)
    latest = {
        product: values_through_month(sales)[-1]
        for product, sales in series.items()
        if values_through_month(sales)
    }
    forecasts = arima.arima_likelihood_intervals(
        spark, awkward_data, tmp_path
    ).collect()
    assert (
        len(forecasts) == len(latest)
        and np.isfinite([row.tn for row in forecasts]).all()
    )
    assert (
        Experiment(spark, tmp_path).read_report("likelihood_arima_failures")["failed"]
        == 0
    )

    monkeypatch.setattr(per_series, "likelihood_arima", lambda batch, horizon: 1 / 0)
    forecasts = arima.arima_likelihood_intervals(spark, awkward_data, tmp_path).filter(
        "low IS NULL AND mu IS NULL"
    )
    assert dict(forecasts.select("product_id", "tn").collect()) == pytest.approx(latest)
    assert Experiment(spark, tmp_path).read_report("likelihood_arima_failures")[
        "failed"
    ] == len(latest)
