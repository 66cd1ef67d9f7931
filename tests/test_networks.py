"""Tests for neural network gradients and forecasts on held-out sales."""

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    error_relative_to_naive,
    make_monthly_sales,
    target_series,
    values_through_month,
    write_tables,
)
from tonnecast.models import networks as layers
from tonnecast.plans import networks
from tonnecast.sources.experiment import Experiment

QUANTILE_LEVELS = [0.1, 0.5, 0.9]


@pytest.mark.parametrize("kind", layers.ENCODERS)
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(1)
    weights = layers.initialize_weights(kind, 6, 3, 2, QUANTILE_LEVELS, seed=1)
    weights["output"] = rng.normal(0, 0.01, weights["output"].shape)
    inputs = rng.normal(size=(9, 6, 3))
    targets = rng.normal(size=(9, 2))
    targets[0, 1] = np.nan

    def pinball_loss(overrides: dict) -> float:
        residuals = targets[:, :, None] - layers.quantiles(
            kind, weights | overrides, inputs
        )
        return np.nansum(
            residuals * (np.array(QUANTILE_LEVELS) - (residuals < 0))
        ) / len(inputs)

    gradients = layers.compute_gradients(
        kind, weights, inputs, targets, QUANTILE_LEVELS
    )
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        delta = rng.normal(0, 1e-6, values.shape)
        central_difference = (
            pinball_loss({name: values + delta}) - pinball_loss({name: values - delta})
        ) / 2
        assert (gradients[name] * delta).sum() == pytest.approx(
            central_difference, rel=1e-4, abs=0
        )


@pytest.mark.parametrize(
    ("job", "models"),
    [
        (networks.forecast_neural_networks, ["attention", "recurrent"]),
        (
            networks.forecast_pretrained_network,
            ["as_is", "fine_tuned", "with_regressor"],
        ),
    ],
)
def test_every_series_has_monotonic_calibrated_quantiles(
    spark, any_data, sample_data, job, models
):
    rows = job(spark, any_data).collect()
    series = target_series(any_data)
    products = sorted(
        product for product, sales in series.items() if values_through_month(sales)
    )
    actual_keys = sorted((row.model, row.product_id, row.period.month) for row in rows)
    assert actual_keys == [
        (model, product, month)
        for model in models
        for product in products
        for month in (1, 2)
    ]
    assert all(
        np.isfinite(row[3:]).all() and list(row[4:]) == sorted(row[4:]) for row in rows
    )
    for model in models if any_data == sample_data else []:
        february_rows = [
            row for row in rows if row.model == model and row.period.month == 2
        ]
        assert (
            error_relative_to_naive(
                {row.product_id: row.tn for row in february_rows}, sample_data
            )
            < 0.95
        )
        rows_with_actuals = [
            (row, series[row.product_id].get(202002)) for row in february_rows
        ]
        assert (
            0.7
            < np.mean(
                [
                    row.q10 <= tn <= row.q90
                    for row, tn in rows_with_actuals
                    if tn is not None
                ]
            )
            < 0.9
        )


def test_saved_network_is_reusable_across_experiments(spark, awkward_data, tmp_path):
    trained_df = networks.forecast_neural_networks(
        spark, awkward_data, tmp_path
    ).filter("model = 'recurrent'")
    model_dir = str(tmp_path / "models" / "recurrent")
    loaded_df = networks.forecast_pretrained_network(
        spark, awkward_data, pretrained=model_dir
    ).filter("model = 'as_is'")
    assert_same_rows(loaded_df.drop("model"), trained_df.drop("model"))
    with pytest.raises(ValueError, match="2 months"):
        networks.forecast_pretrained_network(
            spark, awkward_data, horizon=3, pretrained=model_dir
        )


@pytest.mark.parametrize(
    ("targets", "corpus_windows", "models"),
    [
        ([1], 4, {"as_is", "fine_tuned", "with_regressor"}),
        ([1, 2], 0, {"from_scratch"}),
    ],
    ids=["another product", "all are targets"],
)
def test_pretraining_requires_non_empty_corpus(
    spark, tmp_path, targets, corpus_windows, models
):
    rows = make_monthly_sales(1, range(1, 9)) + make_monthly_sales(2, range(5))
    data_dir = write_tables(
        tmp_path / "data", sell_in=rows, forecast_targets=zip(targets)
    )
    assert {
        row.model
        for row in networks.forecast_pretrained_network(
            spark, data_dir, tmp_path
        ).collect()
    } == models
    assert Experiment(spark, tmp_path).read_report("pretraining") == {
        "corpus_windows": corpus_windows
    }
    model_dir = tmp_path / "models" / "pretrained"
    assert bool(list(model_dir.glob("v*"))) == bool(corpus_windows)
    if not corpus_windows:
        with pytest.raises(ValueError, match="no trained network"):
            networks.forecast_pretrained_network(
                spark, data_dir, pretrained=str(model_dir)
            )
