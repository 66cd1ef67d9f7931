"""Tests for naive forecasts, lags and noise on hand-computed series, and for the experiment entry point."""

import csv
import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_sale_row,
    make_monthly_sales,
    snapshot_mtimes,
    sql_rows,
    target_series,
    write_tables,
)
from tonnecast.operators.panel import add_noise
from tonnecast.plans import baselines, experiments, features, inputs, submissions
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.run_store import run_folder


@pytest.fixture(scope="module")
def worked_data(tmp_path_factory):
    sales = [
        *make_monthly_sales(1, range(1, 13)),
        *make_monthly_sales(2, [3, 6, 9]),
        *(
            make_sale_row(month, 3, tn)
            for month, tn in ((201902, 10.0), (201906, 20.0), (201912, 60.0))
        ),
        *make_monthly_sales(4, [4, None, 8], last=201903),
        make_sale_row(201806, 5, 7.0),
        make_sale_row(201912, 6, 5.0),
        *(make_sale_row(202002, product, 10.0 * product) for product in (1, 2, 3)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        sell_in=sales,
        forecast_targets=[(product,) for product in (1, 1, 2, 3, 4, 5)],
        submitted_forecasts=[
            (1, "a", "b", 12.0),
            (2, "a", "b", 15.0),
            (3, "a", "b", None),
        ],
    )


def read_submission_rows(csv_dir) -> list[tuple]:
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in csv_dir.glob("*.csv")
    ]
    assert parts and all(part[0] == ["product_id", "tn"] for part in parts)
    return [
        (int(product), float(tn) if tn else None)
        for part in parts
        for product, tn in part[1:]
    ]


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (baselines.naive_last_value_job, "naive_last", {1: 12.0, 2: 9.0, 3: 60.0}),
        (baselines.naive_mean_job, "naive_mean", {1: 6.5, 2: 6.0, 3: 30.0, 4: 6.0}),
        (
            baselines.naive_same_month_job,
            "naive_same_month",
            {1: 2.0, 2: 6.0, 3: 10.0, 4: 6.0},
        ),
    ],
)
def test_rerun_overwrites_forecast_file(
    spark, worked_data, tmp_path, job, name, expected
):
    job(spark, worked_data, tmp_path, origin=201906)
    assert_same_rows(
        job(spark, worked_data, tmp_path).select("product_id", "tn"), expected.items()
    )
    assert_same_rows(read_submission_rows(tmp_path / f"{name}.csv"), expected.items())
    assert Experiment(spark, tmp_path).read_report("series_rows") == {
        "before": 22,
        "after": 21,
    }


def test_same_month_forecast_falls_back_to_mean_when_horizon_exceeds_one_year(
    spark, worked_data
):
    forecast_df = baselines.naive_same_month_job(
        spark, worked_data, origin=201906, horizon=14
    )
    assert_same_rows(
        forecast_df, [(1, 3.5, "mean"), (3, 15.0, "mean"), (4, 6.0, "mean")]
    )


def test_row_lags_skip_gaps_and_calendar_lags_preserve_them(spark, worked_data):
    row_lags, calendar_lags = (
        {
            row.period.month: row
            for row in job(spark, worked_data).filter("product_id = 3").collect()
        }
        for job in (features.lag_matrix, features.calendar_lag_matrix)
    )
    assert (row_lags[12].tn_1, row_lags[2].clase, row_lags[6].clase) == (20, 60, None)
    assert (calendar_lags[12].tn_1, calendar_lags[12].tn_6, calendar_lags[4].clase) == (
        None,
        20,
        20,
    )


def test_missing_forecast_is_penalized_only_by_strict_scoring(spark, worked_data):
    scores_df = submissions.score_submissions(spark, worked_data)
    assert_same_rows(scores_df, [("a", "b", 2, 3, 7 / 60, 37 / 60, math.sqrt(14.5))])


def test_completed_submission_contains_every_target(spark, worked_data, tmp_path):
    submissions.complete_submissions(spark, worked_data, tmp_path)
    submission_rows = read_submission_rows(
        tmp_path / "completed.csv" / run_folder("a", "b")
    )
    assert_same_rows(
        submission_rows, [(1, 12.0), (2, 15.0), (3, 30.0), (4, 6.0), (5, None)]
    )
    assert Experiment(spark, tmp_path).table("unresolved").read().collect() == [
        ("a", "b", 1)
    ]


def test_noise_is_log_normal_and_independent(spark, sample_data):
    rows = sorted(features.noisy_panel(spark, sample_data).collect())
    samples = np.array(
        [math.log(row.tn_noisy / row.tn) / 0.3 for row in rows if row.tn]
    )
    std_error = len(samples) ** -0.5
    normal_cdf = np.array([NormalDist().cdf(sample) for sample in np.sort(samples)])
    assert (
        abs(samples.mean()) < 4 * std_error and abs(samples.std() - 1) < 4 * std_error
    )
    assert abs(normal_cdf - np.linspace(0, 1, len(samples))).max() < 2 * std_error
    assert abs(np.corrcoef(samples[1:], samples[:-1])[0, 1]) < 4 * std_error


def test_noise_depends_on_seed_but_not_partitioning(spark, worked_data):
    panel_df = inputs.product_panel(spark, worked_data)
    noisy_rows = add_noise(panel_df, 0.3).collect()
    assert_same_rows(add_noise(panel_df.repartition(5), 0.3), noisy_rows, tolerance=0)
    assert not set(add_noise(panel_df, 0.3, seed=1).collect()) & set(noisy_rows)


@pytest.mark.parametrize(
    "bad",
    [
        {"method": "magic"},
        {"origin": 201913},
        {"horizon": 0},
        {"horizon": -1},
        {"sigma": 0.1},
        {"cohort": "large"},
    ],
)
def test_invalid_parameters_are_rejected_before_writing(
    spark, worked_data, tmp_path, bad
):
    with pytest.raises(ValueError):
        experiments.run_experiment(spark, worked_data, tmp_path, "trial", **bad)
    assert not list(tmp_path.iterdir())


def test_experiment_isolates_output_directory_and_records_parameters(
    spark, worked_data, tmp_path
):
    root = tmp_path / "root"
    experiments.run_experiment(spark, worked_data, root, "first", "mean", 201906, 1)
    first_run_mtimes = snapshot_mtimes(root / "first")
    second_run_df = experiments.run_experiment(
        spark, worked_data, root, "../First", "regression", 201903, 3
    )
    assert_same_rows(
        second_run_df,
        [
            (n, date(2019, 6, 1), tn)
            for n, tn in ((1, 2.0), (3, 10.0), (4, 6.0), (5, 7.0))
        ],
    )
    assert snapshot_mtimes(root / "first") == first_run_mtimes and list(
        tmp_path.iterdir()
    ) == [root]
    saved_params = Experiment(spark, root / "first").read_report("parameters")
    assert (
        saved_params["method"],
        saved_params["origin"],
        saved_params["horizon"],
    ) == ("mean", 201906, 1)


def test_method_scores_match_job_forecasts(spark, awkward_data):
    series = target_series(awkward_data)
    targets = [
        row[0]
        for row in sql_rows(awkward_data, "SELECT DISTINCT * FROM forecast_targets")
    ]
    actuals = np.array(
        [series.get(product, {}).get(202002, 0.0) for product in targets]
    )
    methods = ["last", "naive_blend", "regression", "arima"]
    expected = []
    for method in methods:
        forecast_by_product = dict(
            experiments.run_experiment(spark, awkward_data, method=method)
            .drop("period")
            .collect()
        )
        forecast = np.array(
            [forecast_by_product.get(product) for product in targets], dtype=float
        )
        errors = abs(forecast - actuals)
        n_missing = int(np.isnan(forecast).sum())
        error_rates = (
            np.nansum(errors) / actuals.sum(),
            abs(np.nan_to_num(forecast) - actuals).sum() / actuals.sum(),
        )
        expected.append(
            (
                method,
                len(targets) - n_missing,
                n_missing,
                *error_rates,
                np.nanmean(errors**2) ** 0.5,
            )
        )
    assert_same_rows(
        experiments.compare_methods(spark, awkward_data, methods=methods), expected
    )


def test_run_experiment_supports_auto_method(spark, worked_data):
    forecast = experiments.run_experiment(
        spark, worked_data, method="auto", horizon=1
    ).collect()
    assert sorted(row[:2] for row in forecast) == [
        (product, date(2020, 1, 1)) for product in range(1, 6)
    ]
    assert all(math.isfinite(row.tn) for row in forecast)
