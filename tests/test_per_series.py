"""Tests for per-series forecasting jobs: target coverage, failure handling, resuming and held-out accuracy."""

import numpy as np
import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    error_relative_to_naive,
    make_monthly_sales,
    snapshot_mtimes,
    sql_rows,
    target_series,
    values_through_month,
    write_tables,
)
from tonnecast.functions.periods import month_start_date
from tonnecast.models.fixed_arima import fixed_arima
from tonnecast.operators import per_series
from tonnecast.plans import arima
from tonnecast.plans.passes import BOTH_PASSES
from tonnecast.sources.experiment import Experiment

MONTHS = np.arange(36)
SEASONAL_WAVE = 20 * np.sin(2 * np.pi * MONTHS / 12)

# Product ID -> (history, expected pass, expected two-month-ahead forecast).
SERIES_CASES = {
    1: ([50] * 36, "seasonal", 50.0),
    2: (10 + 2 * MONTHS, "seasonal", 84.0),
    3: (100 + SEASONAL_WAVE, "seasonal", 110.0),
    4: (100 + MONTHS + SEASONAL_WAVE, "seasonal", 147.0),
    5: (71 - 2 * MONTHS, "seasonal", 0.0),
    6: ([4] * 8, "plain", 4.0),
    7: ([3], "plain", 3.0),
    8: ([], None, None),
}


@pytest.fixture(scope="module")
def shaped_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shaped"),
        sell_in=[
            row
            for product, (values, *_) in SERIES_CASES.items()
            for row in make_monthly_sales(product, values)
        ],
        forecast_targets=[(product,) for product in [*SERIES_CASES, 1]],
        forecast_checkpoint=[(1, 0.0), (1, 0.0), (2, None), (7, -9.0), (99, 1.0)],
    )


def test_two_pass_job_forecasts_every_target_with_history(spark, shaped_data, tmp_path):
    expected = [
        (product, len(values), model, tn)
        for product, (values, model, tn) in SERIES_CASES.items()
    ]
    assert_same_rows(
        arima.arima_two_pass_job(spark, shaped_data, tmp_path), expected, 1e-6
    )
    experiment = Experiment(spark, tmp_path)
    assert experiment.read_report("arima_seasonal_pass") == {
        "fitted": 5,
        "failed": 0,
        "unresolved": 3,
    }
    assert experiment.read_report("arima_plain_pass") == {
        "fitted": 2,
        "failed": 0,
        "unresolved": 1,
    }

    original_mtimes = snapshot_mtimes(tmp_path / "arima.csv")
    noisy_df = arima.arima_two_pass_job(spark, shaped_data, tmp_path, noisy=True)
    assert_same_rows(
        experiment.read_forecast("arima_noisy_0.3"), noisy_df.select("product_id", "tn")
    )
    assert noisy_df.filter("product_id = 7").first().tn != 3
    assert snapshot_mtimes(tmp_path / "arima.csv") == original_mtimes


def test_resume_reuses_checkpoint_and_fits_pending_products_once(
    spark, shaped_data, tmp_path
):
    expected = {product: ("computed", tn) for product, (*_, tn) in SERIES_CASES.items()}
    expected |= {1: ("saved", 0.0), 7: ("saved", -9.0), 8: ("unresolved", None)}
    experiment = Experiment(spark, tmp_path)
    for fit_counts in ([4, 1], [0, 0]):
        resumed_df = arima.arima_resume_job(spark, shaped_data, tmp_path)
        assert_same_rows(
            resumed_df,
            [(product, *outcome) for product, outcome in expected.items()],
            1e-6,
        )
        assert [
            experiment.read_report(f"arima_{name}_pass")["fitted"]
            for name in BOTH_PASSES
        ] == fit_counts
    assert_same_rows(experiment.read_forecast("arima"), resumed_df.drop("source"))


def test_checkpoint_is_invalidated_when_seed_or_sales_change(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", sell_in=make_monthly_sales(1, [50]), forecast_targets=[(1,)]
    )

    def run_forecast(output_dir, **options) -> tuple[float, int]:
        tn = (
            arima.arima_two_pass_job(
                spark, data_dir, output_dir, noisy=True, resume=True, **options
            )
            .first()
            .tn
        )
        return (
            tn,
            Experiment(spark, output_dir).read_report("arima_noisy_0.3_plain_pass")[
                "fitted"
            ],
        )

    first_tn, _ = run_forecast(tmp_path, seed=1)
    assert run_forecast(tmp_path, seed=1) == (first_tn, 0)
    second_tn, _ = run_forecast(tmp_path / "fresh", seed=2)
    assert run_forecast(tmp_path, seed=2) == (second_tn, 1) and second_tn != first_tn
    add_rows(data_dir, "sell_in", make_monthly_sales(1, [50]))
    assert run_forecast(tmp_path, seed=2) == pytest.approx((2 * second_tn, 1))


def test_input_checkpoint_overrides_existing_output_only_in_resume_job(spark, tmp_path):
    rows = make_monthly_sales(1, [47]) + make_monthly_sales(2, [5])
    data_dir = write_tables(
        tmp_path,
        sell_in=rows,
        forecast_targets=[(1,), (2,)],
        forecast_checkpoint=[(1, 777.0)],
    )
    initial_rows = arima.arima_two_pass_job(spark, data_dir, tmp_path).collect()
    assert_same_rows(
        arima.arima_resume_job(spark, data_dir, tmp_path),
        [(1, "saved", 777.0), (2, "computed", 5.0)],
    )
    assert Experiment(spark, tmp_path).read_report("arima_plain_pass")["fitted"] == 0
    assert_same_rows(
        arima.arima_two_pass_job(spark, data_dir, tmp_path, resume=True), initial_rows
    )


def test_ideal_run_resumes_only_with_same_noise_and_seed(spark, awkward_data, tmp_path):
    rows = sorted(arima.ideal_resume_job(spark, awkward_data, tmp_path).collect())
    first, resumed, reseeded, noiseless = (row for row in rows if row.product_id == 1)
    assert [row.source for row in (first, resumed, reseeded, noiseless)] == [
        "computed",
        "saved",
        "computed",
        "computed",
    ]
    assert first.tn == resumed.tn != reseeded.tn and noiseless.tn == pytest.approx(84.0)
    assert len(rows) == 20 and {
        (row.source, row.tn) for row in rows if row.product_id != 1
    } == {("unresolved", None)}
    for restart, n_fitted in ((False, 0), (True, 1)):
        arima.ideal_world_job(spark, awkward_data, tmp_path, seed=7, restart=restart)
        assert (
            Experiment(spark, tmp_path).read_report("ideal_seasonal_pass")["fitted"]
            == n_fitted
        )
    fresh_df = arima.ideal_world_job(spark, awkward_data, sigma=0.2, seed=7)
    assert fresh_df.filter("product_id = 1").first().tn == reseeded.tn


def test_failed_order_search_is_reported_with_error_message(
    spark, shaped_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(per_series, "auto_arima", lambda batch, **options: 1 / 0)
    assert (
        arima.forecast_seasonal_arima(spark, shaped_data, tmp_path)
        .filter("status = 'failed'")
        .count()
        == 5
    )
    top_errors = [{"error": "ZeroDivisionError: division by zero", "count": 5}]
    assert Experiment(spark, tmp_path).read_report("seasonal_arima_failures") == {
        "failed": 5,
        "commonest": top_errors,
    }
    assert_same_rows(
        arima.forecast_plain_arima(spark, shaped_data).filter("product_id = 2"),
        [(2, 36, [0, 0, 0], 45.0)],
    )


def test_fixed_order_arima_fits_as_well_as_grid_search_and_forecasts_from_coefficients(
    spark, any_data
):
    def compute_sse_and_last_residual(differences, ar, ma):
        sse = residual = 0 * ar
        for previous, current in zip(differences, differences[1:]):
            residual = current - ar * previous - ma * residual
            sse = sse + residual**2
        return sse, residual

    grid = np.meshgrid(*[np.linspace(-0.9, 0.9, 19)] * 2)
    series = {
        product: values_through_month(sales)
        for product, sales in target_series(any_data).items()
        if values_through_month(sales)
    }
    rows = arima.forecast_fixed_order_arima(spark, any_data).collect()
    assert {row.product_id: row.n_obs for row in rows} == {
        product: len(values) for product, values in series.items()
    }
    for product, n_obs, ar, ma, tn in rows:
        if n_obs < 6:
            assert (ar, ma, tn) == (None, None, None)
            continue
        differences = np.diff(series[product])
        sse, residual = compute_sse_and_last_residual(differences, ar, ma)
        assert (
            max(abs(ar), abs(ma)) <= 1
            and sse
            <= compute_sse_and_last_residual(differences, *grid)[0].min() * (1 + 1e-9)
            + 1e-9
        )
        predicted_change = (1 + ar) * (ar * differences[-1] + ma * residual)
        assert tn == pytest.approx(
            max(series[product][-1] + predicted_change, 0), abs=1e-9
        )


def test_fixed_arima_supports_higher_and_lower_orders():
    innovations = np.random.default_rng(0).normal(size=1500)
    values = [0.0, 0.0]
    for previous, current in zip(innovations, innovations[1:]):
        values.append(1.2 * values[-1] - 0.5 * values[-2] + current + 0.4 * previous)
    fit = fixed_arima(np.c_[values], (2, 0, 1), horizon=1)
    assert [*fit["ar"][0], *fit["ma"][0]] == pytest.approx([1.2, -0.5, 0.4], abs=0.08)
    linear_series = np.c_[[np.nan, *range(1, 12)]]
    for order, expected in (
        ((0, 0, 0), [0, 0]),
        ((0, 1, 0), [11, 11]),
        ((0, 2, 0), [12, 13]),
        ((3, 2, 3), [12, 13]),
    ):
        assert fixed_arima(linear_series, order, horizon=2)["forecast"][
            0
        ] == pytest.approx(expected)


def test_unsupported_orders_are_rejected_instead_of_clamped(spark, shaped_data):
    columns = arima.forecast_fixed_order_arima(
        spark, shaped_data, order=(2, 0, 0)
    ).columns
    assert columns == ["product_id", "n_obs", "ar", "ar2", "ma", "tn"]
    with pytest.raises(ValueError, match="order"):
        arima.forecast_fixed_order_arima(spark, shaped_data, order=(4, 1, 1))
    with pytest.raises(ValueError, match="highest"):
        per_series.forecast_arima(spark.range(0), True, max_orders=(4, 3, 2, 2))


def test_fit_batches_isolates_failing_series(spark):
    def sum_or_raise_on_negative(batch):
        if (batch < 0).any():
            raise ValueError("negative")
        return {"total": np.nansum(batch, axis=0)}

    rows = [(2**62 + n, [1.0, -1.0 if n % 40 == 0 else float(n)]) for n in range(200)]
    series_df = spark.createDataFrame(rows, "id bigint, history array<double>")
    expected = [
        (
            (key, 2, "failed", "ValueError: negative", None)
            if values[1] < 0
            else (key, 2, "ok", None, sum(values))
        )
        for key, values in rows
    ]
    assert_same_rows(
        per_series.fit_batches(series_df, sum_or_raise_on_negative, "total double"),
        expected,
    )


def test_autoregression_matches_polynomial_fit(spark, any_data):
    expected = []
    for product, sales in target_series(any_data).items():
        values = values_through_month(sales)
        if len(values) >= 4 and len({round(value, 5) for value in values[:-1]}) > 1:
            linear_fit = np.polynomial.Polynomial.fit(values[:-1], values[1:], 1)
            expected.append(
                (
                    product,
                    len(values),
                    "ok",
                    float(linear_fit(linear_fit(values[-1]))),
                    False,
                )
            )
        elif values:
            expected.append((product, len(values), "failed", None, True))
    actual = [
        (*row[:4], bool(row.error))
        for row in arima.apply_per_series(spark, any_data).collect()
    ]
    assert_same_rows(actual, expected, 1e-7)


def test_individual_passes_cover_every_target_and_match_two_pass_job(spark, any_data):
    lengths = {
        product: len(values_through_month(sales))
        for product, sales in target_series(any_data).items()
    }
    seasonal = arima.forecast_seasonal_arima(spark, any_data).collect()
    nonseasonal = {
        row.product_id: row
        for row in arima.forecast_plain_arima(spark, any_data).collect()
    }
    assert_same_rows(
        [row[:1] for row in seasonal],
        sql_rows(any_data, "SELECT DISTINCT * FROM forecast_targets"),
    )
    assert nonseasonal.keys() == {
        product for product, length in lengths.items() if length
    }
    assert all(
        0 <= row.tn < np.inf and np.less_equal(row.arima_order, [3, 2, 3]).all()
        for row in nonseasonal.values()
    )

    expected = []
    for product, n_obs, status, order, tn in seasonal:
        assert n_obs == lengths.get(product, 0)
        if n_obs >= 24:
            assert (
                status == "ok"
                and tn >= 0
                and np.less_equal(order, [3, 2, 3, 2, 1, 2]).all()
            )
            expected.append((product, n_obs, "seasonal", tn))
        else:
            assert (status, order, tn) == ("short", None, None)
            expected.append(
                (
                    product,
                    n_obs,
                    *(("plain", nonseasonal[product].tn) if n_obs else (None, None)),
                )
            )
    assert_same_rows(arima.arima_two_pass_job(spark, any_data), expected)


@pytest.mark.parametrize(
    "job", [arima.forecast_seasonal_arima, arima.forecast_plain_arima]
)
def test_arima_outperforms_naive_baseline_on_held_out_sales(spark, sample_data, job):
    forecast = dict(job(spark, sample_data).select("product_id", "tn").collect())
    assert error_relative_to_naive(forecast, sample_data) < 1


def test_backtest_matches_two_pass_job_at_each_cutoff(spark, awkward_data):
    series = target_series(awkward_data)
    expected = [
        (month_start_date(cutoff), product, model, tn, series[product].get(cutoff + 2))
        for cutoff in (201908, 201910)
        for product, n_obs, model, tn in arima.arima_two_pass_job(
            spark, awkward_data, origin=cutoff
        ).collect()
        if n_obs
    ]
    assert_same_rows(arima.backtest_arima(spark, awkward_data), expected)


def test_ideal_world_job_scores_against_all_finite_actuals(
    spark, awkward_data, tmp_path
):
    scored_df = arima.ideal_world_job(spark, awkward_data, tmp_path).drop("tn_real")
    unresolved = [
        (product, n_obs, None, 0.02)
        for product, n_obs in ((2, 8), (3, 0), (4, 0), (5, 0))
    ]
    assert_same_rows(scored_df, [(1, 36, 84.0, 0.02), *unresolved])
    assert Experiment(spark, tmp_path).read_report("ideal_score")["unresolved"] == 4


def test_noise_degrades_ideal_forecasts(spark, sample_data, tmp_path):
    noisy, noiseless = sorted(
        arima.ideal_noise_sensitivity(spark, sample_data, tmp_path).collect()
    )
    assert noiseless.n_scored == noiseless.n_eligible == noisy.n_scored >= 100
    assert noiseless.total_error_rate < 0.05
    assert 1.5 * noiseless.total_error_rate < noisy.total_error_rate < 0.25
    assert noiseless.total_error_rate == pytest.approx(
        arima.ideal_world_job(spark, sample_data).first()[-1]
    )
    assert all(
        snapshot_mtimes(tmp_path / "ideal_forecasts" / f"variant={name}")
        for name in ("plain", "noisy")
    )
