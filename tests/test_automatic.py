"""Tests for the automatic forecast and its candidates: coverage, holdout accuracy and data leakage."""

import math
from datetime import date
from itertools import count
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from tests import awkward
from tests.support import (
    add_rows,
    assert_same_rows,
    error_relative_to_naive,
    make_sale_row,
    make_monthly_sales,
    target_series,
    values_through_month,
    write_tables,
)
from tonnecast.functions.periods import month_start_date, shift_month
from tonnecast.operators import examples, per_series, trees
from tonnecast.operators.automatic import CANDIDATES, AutoSettings, forecast_candidates
from tonnecast.operators.ensemble import Blend
from tonnecast.plans import automatic, baselines, cycle, inputs
from tonnecast.sources.experiment import Experiment

FORECAST_PERIODS = [date(2020, 1, 1), date(2020, 2, 1)]


def products_with_history(data_dir: str) -> list[int]:
    return sorted(
        product
        for product, months in target_series(data_dir).items()
        if values_through_month(months)
    )


@pytest.mark.parametrize(
    "job",
    [
        automatic.forecast_exponential_smoothing,
        automatic.forecast_theta,
        automatic.forecast_direct_trees,
        automatic.forecast_recursive_trees,
    ],
)
def test_candidate_forecasts_all_series_and_beats_naive_baseline(
    spark, any_data, sample_data, job
):
    rows = job(spark, any_data).collect()
    assert sorted(row[:2] for row in rows) == [
        (p, period)
        for p in products_with_history(any_data)
        for period in FORECAST_PERIODS
    ]
    assert all(math.isfinite(row.tn) for row in rows)
    if any_data == sample_data:
        february_forecast = {
            row.product_id: row.tn for row in rows if row.period == FORECAST_PERIODS[1]
        }
        assert error_relative_to_naive(february_forecast, sample_data) < 0.95


@pytest.mark.parametrize("step", [1, 3])
def test_training_features_match_history_truncated_at_anchor(spark, step):
    history = [4.0, None, -2.0, 0.0, None, None, *map(float, range(1, 16)), None, 9.0]

    def make_history_df(lengths):
        rows = [
            (month_start_date(shift_month(201912, n - len(history))), history[:n])
            for n in lengths
        ]
        return spark.createDataFrame(rows, "cutoff date, history array<double>")

    lengths = [
        n
        for n in range(1, len(history) - step + 1)
        if history[n + step - 1] is not None
    ]
    feature_exprs = [
        "anchor",
        "unit",
        "level",
        examples.recent_mean(24),
        *map(examples.deviation, (0, -1, -30)),
    ]
    assert_same_rows(
        examples.build_training_examples(
            make_history_df([len(history)]), step
        ).selectExpr(*feature_exprs),
        examples.build_latest_examples(make_history_df(lengths)).selectExpr(
            *feature_exprs
        ),
    )
    assert examples.count_examples(make_history_df([len(history)]), step) == len(
        lengths
    )


def test_path_features_match_history_extended_with_path(spark):
    history = [4.0, None, -2.0, 9.0, None]
    paths = [(1.0, -3.0), (-7.0, 0.5), (0.0, 2.0)]
    cutoff = month_start_date(201912)
    ddl = "cutoff date, history array<double>"
    paths_df = spark.createDataFrame(
        [(cutoff, history, *zip(*paths))],
        f"{ddl}, near array<double>, far array<double>",
    )
    extended_df = spark.createDataFrame(
        [(cutoff, [*history, *path], n) for n, path in enumerate(paths)],
        f"{ddl}, path int",
    )
    feature_exprs = [
        "path",
        "anchor",
        "unit",
        "level",
        examples.recent_mean(24),
        *map(examples.deviation, (0, -1, -2)),
    ]
    assert_same_rows(
        examples.build_path_examples(paths_df, ["near", "far"]).selectExpr(
            *feature_exprs
        ),
        examples.build_latest_examples(extended_df, 2).selectExpr(*feature_exprs),
        tolerance=0,
    )


def test_saved_trees_are_reused_until_a_parameter_changes(
    spark, awkward_data, tmp_path, monkeypatch
):
    direct_rows = automatic.forecast_direct_trees(
        spark, awkward_data, tmp_path
    ).collect()

    def failing_fit(*_):
        raise InterruptedError

    monkeypatch.setattr(trees, "fit_trees", failing_fit)
    assert_same_rows(
        automatic.forecast_direct_trees(spark, awkward_data, tmp_path),
        direct_rows,
        tolerance=0,
    )
    recursive_rows = automatic.forecast_recursive_trees(
        spark, awkward_data, tmp_path, horizon=6
    ).collect()
    assert len(recursive_rows) == 3 * len(direct_rows)
    assert_same_rows(
        *(
            [row for row in rows if row.period == FORECAST_PERIODS[0]]
            for rows in (recursive_rows, direct_rows)
        )
    )
    with pytest.raises(InterruptedError):
        automatic.forecast_direct_trees(spark, awkward_data, tmp_path, seed=1)


def test_candidates_do_not_use_data_after_cutoff(spark, awkward_data, tmp_path):
    tables = awkward.build_edge_case_tables()
    future_sales = [
        make_sale_row(month, product, 500.0)
        for month in (201911, 201912, 202001)
        for product in range(95, 130)
    ]
    modified_dir = write_tables(
        tmp_path / "data",
        **tables | {"sell_in": future_sales + tables["sell_in"][::-1]},
    )

    def get_validation_forecasts(data_dir: str, output_dir):
        forecast = automatic.auto_forecast_job(spark, data_dir, output_dir).collect()
        assert sorted(
            product for product, tn in forecast if math.isfinite(tn)
        ) == products_with_history(data_dir)
        candidates_df = (
            Experiment(spark, output_dir).table("auto_rmse_candidates").read()
        )
        return candidates_df.where("cutoff < '2019-12-01'").drop("actual")

    original_df = get_validation_forecasts(awkward_data, tmp_path / "a")
    assert_same_rows(
        get_validation_forecasts(modified_dir, tmp_path / "b"), original_df
    )


def test_shared_models_are_fitted_at_every_cutoff(spark, awkward_data):
    settings = AutoSettings(candidates=["recursive_trees"])
    fitted_cutoffs = []
    panel_df = inputs.target_panel(spark, awkward_data)
    forecast_candidates(
        panel_df,
        settings,
        keep=lambda name, cutoff, train: fitted_cutoffs.append(cutoff),
    )
    assert sorted(fitted_cutoffs) == [201908, 201910, 201912]


def test_candidate_plan_avoids_sort_aggregate_and_filters_history_once(spark, tmp_path):
    rows = make_monthly_sales(1, [1, None, 4, 2]) + make_monthly_sales(2, [5])
    panel_df = inputs.target_panel(
        spark, write_tables(tmp_path, sell_in=rows, forecast_targets=[(1,), (2,)])
    )
    candidates_df = forecast_candidates(
        panel_df, AutoSettings(horizon=1, windows=0, candidates=["theta"])
    )
    assert_same_rows(
        candidates_df.select("product_id", "usual_change"), [(1, 2.5), (2, None)]
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("filter(history") == 1


def test_trees_learn_seasonal_spike_and_respect_size_parameters(spark, tmp_path):
    seasonality = np.tile([10, 100, *[10] * 10], 3)
    noise = np.random.default_rng(0).uniform(0.95, 1.05, (200, 36))
    rows = [
        row
        for product in range(200)
        for row in make_monthly_sales(product, seasonality * noise[product])
    ]
    data_dir = write_tables(
        tmp_path / "data", sell_in=rows, forecast_targets=zip(range(200))
    )
    for job in (automatic.forecast_direct_trees, automatic.forecast_recursive_trees):
        forecast = job(spark, data_dir, tmp_path).collect()
        assert [row.tn for row in forecast] == pytest.approx(
            [seasonality[row.period.month - 1] for row in forecast], rel=0.1
        )
    automatic.forecast_direct_trees(spark, data_dir, tmp_path, trees=6, depth=3)
    saved_model = automatic.shared_model_store(
        Experiment(spark, tmp_path), "trees_step_2"
    ).load()
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == (6, 3)


def test_failed_fit_falls_back_to_seasonal_naive_and_is_reported(
    spark, tmp_path, monkeypatch
):
    def failing_fit(batch, horizon):
        raise ArithmeticError("no fit")

    monkeypatch.setattr(per_series, "auto_smoothing", failing_fit)
    monkeypatch.setattr(
        per_series,
        "dynamic_theta",
        lambda batch, horizon: {"forecast": batch[:horizon].T * np.inf},
    )
    rows = make_monthly_sales(1, range(1, 15)) + make_monthly_sales(2, [5, 7, None])
    data_dir = write_tables(
        tmp_path / "data", sell_in=rows, forecast_targets=[(1,), (2,)]
    )
    experiment = Experiment(spark, tmp_path)
    expected = [
        (1, FORECAST_PERIODS[0], 3.0),
        (1, FORECAST_PERIODS[1], 4.0),
        (2, FORECAST_PERIODS[0], 7.0),
        (2, FORECAST_PERIODS[1], 7.0),
    ]
    errors_by_model = {
        "smoothing": "ArithmeticError: no fit",
        "theta": per_series.NOT_FINITE_ERROR,
    }
    for job, name in zip(
        (automatic.forecast_exponential_smoothing, automatic.forecast_theta),
        errors_by_model,
    ):
        assert_same_rows(
            [row[:3] for row in job(spark, data_dir, tmp_path).collect()], expected
        )
        top_errors = [{"error": errors_by_model[name], "count": 2}]
        assert experiment.read_report(f"{name}_failures") == {
            "failed": 2,
            "commonest": top_errors,
        }

    leaderboard_df = automatic.auto_leaderboard(
        spark,
        data_dir,
        tmp_path,
        windows=1,
        metric="mape",
        candidates=list(errors_by_model),
    )
    assert_same_rows(
        leaderboard_df.select("model", "n_cases"),
        [(name, 3) for name in ("seasonal_naive", *errors_by_model, "ensemble")],
    )
    top_errors = [
        {"model": name, "error": error, "count": 4}
        for name, error in errors_by_model.items()
    ]
    assert experiment.read_report("auto_mape_fallbacks") == {
        "failed": 8,
        "commonest": top_errors,
    }


def test_all_metrics_use_same_validation_cases_for_scores_and_weights(
    spark, awkward_data, tmp_path
):
    rows = automatic.metric_choice_job(
        spark, awkward_data, tmp_path, candidates=["smoothing", "theta"]
    ).collect()
    experiment = Experiment(spark, tmp_path)
    series = target_series(awkward_data)
    stored_cases = experiment.table("auto_candidates").read().collect()
    models = ["seasonal_naive", "smoothing", "theta"]

    def get_error_scale(case, metric: str) -> float:
        abs_diffs = np.abs(
            np.diff(
                values_through_month(
                    series[case.product_id], case.cutoff.year * 100 + case.cutoff.month
                )
            )
        )
        return {
            "rmse": 1,
            "mape": case.actual,
            "mase": abs_diffs.mean() if len(abs_diffs) else 0,
        }[metric]

    assert len(rows) == 12
    for metric, power in (("rmse", 2), ("mape", 1), ("mase", 1)):
        results = {row.model: row for row in rows if row.metric == metric}
        weights = {model: np.eye(3)[index] for index, model in enumerate(models)}
        weights["ensemble"] = np.array([results[model].weight for model in models])
        assert weights["ensemble"].min() >= 0 and weights[
            "ensemble"
        ].sum() == pytest.approx(1)
        validation_cases = [
            case
            for case in stored_cases
            if case.actual is not None and get_error_scale(case, metric) >= 1e-6
        ]
        holdout_cases = [
            case for case in stored_cases if case.period == FORECAST_PERIODS[1]
        ]
        actuals = np.array(
            [series[case.product_id].get(202002, 0) for case in holdout_cases]
        )
        for model, model_weights in weights.items():
            validation_preds, holdout_preds = (
                [[case[name] for name in models] for case in split] @ model_weights
                for split in (validation_cases, holdout_cases)
            )
            errors = [
                abs(tn - case.actual) / get_error_scale(case, metric)
                for tn, case in zip(validation_preds, validation_cases)
            ]
            assert results[model].score == pytest.approx(
                np.mean(np.power(errors, power)) ** (1 / power)
            )
            assert results[model].total_error_rate == pytest.approx(
                np.abs(holdout_preds - actuals).sum() / actuals.sum()
            )
            assert results["ensemble"].score <= results[model].score
        saved_forecast = experiment.read_forecast(f"auto_{metric}")
        assert_same_rows(
            saved_forecast,
            [
                (case.product_id, float(tn))
                for case, tn in zip(holdout_cases, holdout_preds)
            ],
        )

    with pytest.raises(ValueError, match="unknown"):
        automatic.metric_choice_job(
            spark, awkward_data, tmp_path / "refused", metrics=["rmse", "luck"]
        )
    assert not (tmp_path / "refused").exists()


def test_monthly_cycle_trains_once_and_never_revises_forecasts(
    spark, tmp_path, monkeypatch
):
    tables = awkward.build_edge_case_tables()
    tables["sell_in"] = [*tables["sell_in"], make_sale_row(201911, 555, 3.0)]
    tables["forecast_targets"] = [*tables["forecast_targets"], (555,)]
    data_dir = write_tables(tmp_path / "data", **tables)
    history = cycle.monthly_forecast_cycle_job(spark, data_dir, tmp_path).collect()
    expected = [
        (
            month_start_date(origin),
            product,
            step,
            month_start_date(month),
            months.get(month) if month <= 201912 else None,
        )
        for product, months in target_series(data_dir).items()
        for origin in (201910, 201911, 201912)
        for step, month in ((1, shift_month(origin, 1)), (2, shift_month(origin, 2)))
        if values_through_month(months, origin)
    ]
    assert_same_rows([(*row[:4], row.actual) for row in history], expected)
    assert all(math.isfinite(row.tn) for row in history)

    training_run = Experiment(spark, tmp_path / "cycle_model")
    blend = Blend(**automatic.ensemble_store(training_run, "rmse").load())
    first_cutoff_df = (
        training_run.table("auto_rmse_candidates").read().where("cutoff = '2019-10-01'")
    )
    october_forecast = [
        (row.product_id, row.step, row.tn) for row in history if row.origin.month == 10
    ]
    assert_same_rows(
        first_cutoff_df.select("product_id", "step", blend.applied_to()),
        october_forecast,
    )

    monkeypatch.setattr(trees, "fit_trees", lambda *_: pytest.fail("trained again"))
    add_rows(
        data_dir,
        "sell_in",
        [make_sale_row(201901, 555, 0.0), make_sale_row(201901, 100, 9999.0)],
    )
    rerun_df = cycle.close_month(spark, data_dir, tmp_path, 201912)
    assert_same_rows(rerun_df, history, tolerance=0)


def test_previous_series_fits_are_reused_including_failures(
    spark, tmp_path, monkeypatch
):
    rows = make_monthly_sales(1, range(1, 15)) + make_monthly_sales(2, [5, 7, None])
    panel_df = inputs.target_panel(
        spark, write_tables(tmp_path, sell_in=rows, forecast_targets=[(1,), (2,)])
    )
    monkeypatch.setattr(
        per_series,
        "dynamic_theta",
        lambda batch, horizon: {"forecast": batch[-horizon:].T},
    )
    fitted_df = forecast_candidates(
        panel_df, AutoSettings(windows=1, candidates=["smoothing", "theta"])
    )
    monkeypatch.setattr(
        per_series, "fit_together", lambda *_: pytest.fail("fitted again")
    )
    reused_df = forecast_candidates(
        panel_df,
        AutoSettings(windows=0, candidates=["smoothing", "theta"]),
        fitted=fitted_df,
    )
    expected = sorted(fitted_df.where("cutoff = '2019-12-01'").collect())
    assert sorted(reused_df.collect()) == expected and [
        len(row.fallbacks) for row in expected
    ] == [0, 0, 1, 1]


def test_monthly_cycle_fits_each_series_once_in_training_month(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        sell_in=[make_sale_row(201912, 1, 4.0)],
        forecast_targets=[(1,)],
    )
    monkeypatch.setattr(per_series, "fit_together", Mock(wraps=per_series.fit_together))
    history = cycle.monthly_forecast_cycle_job(
        spark, data_dir, tmp_path, months=1
    ).collect()
    assert [row.tn for row in history] == pytest.approx([4.0, 4.0])
    assert per_series.fit_together.call_count == 1


@pytest.mark.usefixtures("as_if_large")
def test_leaderboard_scores_stored_validation_forecasts(spark, sample_data, tmp_path):
    leaderboard = {
        row.model: row
        for row in automatic.auto_leaderboard(spark, sample_data, tmp_path).collect()
    }
    cases = (
        Experiment(spark, tmp_path)
        .table("auto_rmse_candidates")
        .read()
        .dropna(subset="actual")
        .toPandas()
    )
    expected_cases = [
        (
            product,
            months.get(month - 100, values_through_month(months, cutoff)[-1]),
            months[month],
        )
        for product, months in target_series(sample_data).items()
        for cutoff in (201908, 201910)
        for month in (shift_month(cutoff, 1), shift_month(cutoff, 2))
        if month in months and values_through_month(months, cutoff)
    ]
    actual_cases = cases[["product_id", "seasonal_naive", "actual"]].itertuples(
        index=False
    )
    assert_same_rows(actual_cases, expected_cases)

    weights = [leaderboard[name].weight for name in CANDIDATES]
    assert (
        min(weights) >= 0
        and sum(weights) == pytest.approx(1)
        and leaderboard["ensemble"].weight is None
    )
    cases["ensemble"] = cases[list(CANDIDATES)] @ weights
    for name, row in leaderboard.items():
        errors = (cases[name] - cases.actual).abs()
        relative_errors = (errors / cases.actual)[cases.actual > 0]
        assert row[1:4] == pytest.approx(
            (len(cases), np.sqrt((errors**2).mean()), relative_errors.median())
        )
        assert leaderboard["ensemble"].rmse <= row.rmse
        assert row.median_error <= 1.5 * leaderboard["seasonal_naive"].median_error


def test_ensemble_is_accurate_and_quantiles_are_calibrated(spark, sample_data):
    rows = automatic.auto_forecast_quantiles(spark, sample_data).collect()
    series = target_series(sample_data)
    assert len(rows) == 2 * len(products_with_history(sample_data))
    assert all(
        np.isfinite(row[2:]).all() and list(row[3:]) == sorted(row[3:]) for row in rows
    )
    rows_with_actuals = [
        (row, series[row.product_id].get(202000 + row.month_start.month))
        for row in rows
    ]
    rows_with_actuals = [(row, tn) for row, tn in rows_with_actuals if tn is not None]
    assert (
        0.7 < np.mean([row.q10 <= tn <= row.q90 for row, tn in rows_with_actuals]) < 0.9
    )
    assert 0.4 < np.mean([tn <= row.q50 for row, tn in rows_with_actuals]) < 0.6
    february_forecast = {
        row.product_id: row.mean_tn for row in rows if row.month_start.month == 2
    }
    assert error_relative_to_naive(february_forecast, sample_data) < 0.95


def test_no_candidate_starts_after_the_time_limit(spark, awkward_data, tmp_path):
    time_limited_df = automatic.auto_forecast_job(
        spark, awkward_data, tmp_path, metric="mae", time_limit=0
    )
    seasonal_naive_df = baselines.forecast_seasonal_naive(spark, awkward_data).where(
        "period = '2020-02-01'"
    )
    assert_same_rows(time_limited_df, seasonal_naive_df.select("product_id", "tn"))
    assert Experiment(spark, tmp_path).read_report("auto_mae_validation")[
        "weights"
    ] == {"seasonal_naive": 1}


@pytest.fixture
def slow_fits(monkeypatch):
    """Mock the monotonic clock to advance by one day per call."""
    monkeypatch.setattr(
        "tonnecast.operators.automatic.time",
        SimpleNamespace(monotonic=count(step=86_400).__next__),
    )


@pytest.mark.usefixtures("slow_fits")
def test_leaderboard_and_quantiles_include_all_candidates_regardless_of_fit_time(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        sell_in=[make_sale_row(201912, 1, 4.0)],
        forecast_targets=[(1,)],
    )
    assert_same_rows(
        automatic.auto_leaderboard(spark, data_dir, windows=1).select("model"),
        zip([*CANDIDATES, "ensemble"]),
    )
    automatic.auto_forecast_quantiles(spark, data_dir, tmp_path, windows=1)
    assert (
        tuple(
            Experiment(spark, tmp_path).read_report("auto_rmse_validation")["weights"]
        )
        == CANDIDATES
    )


@pytest.mark.usefixtures("slow_fits")
def test_metric_comparison_includes_all_candidates_regardless_of_fit_time(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        sell_in=[make_sale_row(201912, 1, 4.0)],
        forecast_targets=[(1,)],
    )
    result_df = automatic.metric_choice_job(spark, data_dir, tmp_path).select(
        "metric", "model"
    )
    models = (*CANDIDATES, "ensemble")
    assert_same_rows(
        result_df,
        [(metric, model) for metric in ("rmse", "mape", "mase") for model in models],
    )


@pytest.mark.usefixtures("slow_fits")
def test_monthly_cycle_saves_all_candidates_regardless_of_fit_time(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        sell_in=[make_sale_row(201912, 1, 4.0)],
        forecast_targets=[(1,)],
    )
    monkeypatch.setattr(inputs, "sales", Mock(wraps=inputs.sales))
    history = cycle.monthly_forecast_cycle_job(
        spark, data_dir, tmp_path, months=1
    ).collect()
    assert inputs.sales.call_count == 1
    saved_ensemble = automatic.ensemble_store(
        Experiment(spark, tmp_path / "cycle_model"), "rmse"
    ).load()
    assert tuple(saved_ensemble["weights"]) == CANDIDATES

    monkeypatch.setattr(
        cycle, "train_ensemble", lambda *_: pytest.fail("trained again")
    )
    assert_same_rows(
        cycle.monthly_forecast_cycle_job(spark, data_dir, tmp_path, months=1), history
    )


def test_attention_network_can_be_a_candidate_on_noisy_series(
    spark, awkward_data, tmp_path
):
    options = {"candidates": ["attention"], "windows": 1, "noisy": True}
    forecast = automatic.auto_forecast_job(
        spark, awkward_data, tmp_path, **options
    ).collect()
    assert sorted(
        product for product, tn in forecast if math.isfinite(tn)
    ) == products_with_history(awkward_data)
    report = Experiment(spark, tmp_path).read_report("auto_rmse_noisy_0.25_validation")
    assert list(report["weights"]) == ["seasonal_naive", "attention"]
    assert (
        report["error"]
        <= report["model_errors"]["attention"]
        < report["model_errors"]["seasonal_naive"]
    )


def test_forecasts_from_single_month_of_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sell_in=[make_sale_row(201912, 1, 4.0)], forecast_targets=[(1,)]
    )
    rows = automatic.auto_forecast_quantiles(spark, data_dir).collect()
    assert np.array([row[2:] for row in rows]) == pytest.approx(np.full((2, 10), 4.0))


@pytest.mark.parametrize("bad", [{"metric": "luck"}, {"candidates": ["tea leaves"]}])
def test_unknown_settings_are_rejected(bad):
    with pytest.raises(ValueError, match="unknown"):
        AutoSettings(**bad)
