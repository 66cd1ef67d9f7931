"""Tests for the candidate models' predictive distributions, quantile loss, and ensemble."""

from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_sale_row,
    make_monthly_sales,
    target_series,
    write_tables,
)
from tonnecast.functions.periods import month_start_date, shift_month
from tonnecast.operators import per_series
from tonnecast.operators.automatic import CANDIDATES
from tonnecast.operators.ensemble import fit_quantile_weights
from tonnecast.plans.probabilistic import probabilistic_ensemble_job
from tonnecast.session import create_local_dataframe
from tonnecast.sources.experiment import Experiment

QUANTILE_LEVELS = np.arange(1, 10) / 10


def loss(quantiles: np.ndarray, actuals: np.ndarray) -> float:
    is_observed = np.isfinite(actuals)
    errors = actuals[is_observed, None] - quantiles[is_observed]
    return (
        2
        * np.maximum(QUANTILE_LEVELS * errors, (QUANTILE_LEVELS - 1) * errors).sum()
        / 9
        / np.abs(actuals[is_observed]).sum()
    )


def test_all_models_are_calibrated_and_ensemble_has_lowest_loss(
    spark, sample_data, tmp_path
):
    series = target_series(sample_data)
    rows_by_model = defaultdict(list)
    for row in sorted(
        probabilistic_ensemble_job(spark, sample_data, tmp_path).collect()
    ):
        rows_by_model[row.model].append(row)
    key_grid = product((201908, 201910, 201912), sorted(series), (1, 2))
    forecast_keys = [
        (cutoff, product_id, step)
        for cutoff, product_id, step in key_grid
        if min(series[product_id]) <= cutoff
    ]
    actuals = np.array(
        [
            series[product_id].get(shift_month(cutoff, step), np.nan)
            for cutoff, product_id, step in forecast_keys
        ]
    )
    is_final_cutoff = np.array([cutoff == 201912 for cutoff, *_ in forecast_keys])
    validation_actuals = np.where(is_final_cutoff, np.nan, actuals)
    is_holdout = is_final_cutoff & np.isfinite(actuals)
    predictions = {
        model: np.array([row[4:14] for row in rows])
        for model, rows in rows_by_model.items()
    }
    assert rows_by_model.keys() == {*CANDIDATES, "ensemble"}

    for model, rows in rows_by_model.items():
        quantiles = predictions[model][:, 1:]
        assert [row[1:4] for row in rows] == [
            (month_start_date(cutoff), *rest) for cutoff, *rest in forecast_keys
        ]
        assert np.array([row.actual for row in rows], float) == pytest.approx(
            validation_actuals, nan_ok=True
        )
        assert np.isfinite(predictions[model]).all() and (np.diff(quantiles) >= 0).all()
        assert (
            rows_by_model["ensemble"][0].loss
            <= rows[0].loss
            == pytest.approx(loss(quantiles, validation_actuals))
        )
        assert (
            0.65
            < np.mean(
                ((quantiles[:, 0] <= actuals) & (actuals <= quantiles[:, -1]))[
                    is_holdout
                ]
            )
            < 0.92
        )

    weights = {model: rows_by_model[model][0].weight for model in CANDIDATES}
    experiment = Experiment(spark, tmp_path)
    assert min(weights.values()) >= 0 and sum(weights.values()) == pytest.approx(1)
    assert predictions["ensemble"] == pytest.approx(
        sum(weight * predictions[model] for model, weight in weights.items())
    )
    assert experiment.read_report("probabilistic_validation")["weights"] == weights
    last_step_rows = (
        row
        for row in rows_by_model["ensemble"]
        if (row.cutoff.month, row.step) == (12, 2)
    )
    february_forecast = [(row.product_id, row.mean_tn) for row in last_step_rows]
    assert_same_rows(experiment.read_forecast("probabilistic"), february_forecast)


def test_quantile_weights_are_as_good_as_grid_search(spark):
    rng = np.random.default_rng(0)
    actuals = rng.normal(10, 2, 50)
    model_quantiles = [
        rng.normal(10, 1, (50, 1)) + width * (QUANTILE_LEVELS - 0.5)
        for width in (0, 20, 3)
    ]
    rows = zip(
        actuals.repeat(9),
        np.tile(QUANTILE_LEVELS, 50),
        *(quantiles.ravel() for quantiles in model_quantiles)
    )
    validation_df = create_local_dataframe(
        spark, rows, "actual double, level double, a double, b double, c double"
    )
    weights = list(fit_quantile_weights(validation_df, ["a", "b", "c"]).values())
    grid = [
        (a / 40, b / 40, 1 - (a + b) / 40) for a in range(41) for b in range(41 - a)
    ]
    best_grid_loss = min(
        loss(np.tensordot(grid_weights, model_quantiles, 1), actuals)
        for grid_weights in grid
    )
    assert (
        loss(np.tensordot(weights, model_quantiles, 1), actuals)
        <= 1.001 * best_grid_loss
    )


def test_failed_candidate_falls_back_to_seasonal_naive_distribution(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(per_series, "dynamic_theta", lambda batch, horizon: 1 / 0)
    sales = [*make_monthly_sales(1, [4, 6, 8]), make_sale_row(202001, 1, 99.0)]
    data_dir = write_tables(tmp_path / "data", sell_in=sales, forecast_targets=[(1,)])
    forecasts_df = probabilistic_ensemble_job(
        spark, data_dir, tmp_path, candidates=["theta"]
    ).filter("month(cutoff) = 12")
    # The last-value forecast has a historical error of 2 one month ahead and 4 two months ahead.
    expected = [(step, 8 - 2 * step * 1.2815516, 8.0, None) for step in (1, 2)]
    assert_same_rows(
        forecasts_df.select("step", "q10", "q50", "actual"), expected * 3, 1e-6
    )
    assert (
        Experiment(spark, tmp_path).read_report("probabilistic_fallbacks")["failed"]
        == 4
    )


def test_empty_validation_set_gives_equal_weights_and_null_loss(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sell_in=[make_sale_row(201912, 1, 4.0)], forecast_targets=[(1,)]
    )
    forecasts_df = probabilistic_ensemble_job(spark, data_dir, horizon=3, windows=1)
    result_df = forecasts_df.select("model", "cutoff", "q50", "weight", "loss")
    weights = dict.fromkeys(CANDIDATES, 0.2) | {"ensemble": None}
    assert_same_rows(
        result_df,
        [
            (model, date(2019, 12, 1), 4.0, weight, None)
            for model, weight in weights.items()
        ]
        * 3,
    )
