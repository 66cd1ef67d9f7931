"""Tests for regression experiment settings, experiment replay and the customer-level bottom-up forecast."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_sale_row, sql_rows, write_tables
from tonnecast.plans import experiments, regression
from tonnecast.plans.inputs_sql import SALES, TARGETS
from tonnecast.sources.experiment import Experiment


def test_experiments_use_own_settings_and_replay_reproduces_results(
    spark, sample_data, tmp_path
):
    rows = experiments.replay_experiments_job(spark, sample_data, tmp_path).collect()
    for name, cohort, sigma, seed in experiments.REGRESSION_EXPERIMENTS:
        standalone_df = regression.lag_regression_noisy_job(
            spark, sample_data, cohort=cohort, sigma=sigma, seed=seed
        )
        expected = [
            (row.product_id, cohort, sigma, seed, row.noisy_series, row.tn)
            for row in standalone_df.collect()
        ]
        assert_same_rows([row[1:] for row in rows if row.experiment == name], expected)
    assert_same_rows([row[1:] for row in rows if row.experiment == "replay"], expected)

    saved_params = Experiment(spark, tmp_path / "reseeded").read_report("parameters")
    assert Experiment(spark, tmp_path / "replay").read_report(
        "parameters"
    ) == saved_params | {"experiment": "replay"}
    assert saved_params.keys() == {
        "experiment",
        "input",
        "method",
        "origin",
        "horizon",
        "cohort",
        "sigma",
        "seed",
    }
    assert (tmp_path / "replay" / "regression_noisy_0.2.csv").exists()
    assert (tmp_path / "plain" / "regression.csv").exists()


@pytest.mark.usefixtures("as_if_large")
def test_bottom_up_forecast_matches_least_squares_over_all_pairs(
    spark, sample_data, tmp_path
):
    monthly_sales_query = f"""WITH {SALES}, {TARGETS} SELECT customer_id, product_id, periodo, sum(tn)::DOUBLE
        FROM sales JOIN targets USING (product_id) GROUP BY ALL"""
    sales_by_pair = {}
    for customer, product, month, tn in sql_rows(sample_data, monthly_sales_query):
        sales_by_pair.setdefault((customer, product), {})[month] = tn

    def build_design_matrix(year: int) -> dict:
        months = range(year * 100 + 1, year * 100 + 13)
        active_pairs = {
            pair: sales
            for pair, sales in sales_by_pair.items()
            if sales.keys() & set(months)
        }
        return {
            pair: [1, *(sales.get(month, 0) for month in months)]
            for pair, sales in active_pairs.items()
        }

    training_features = build_design_matrix(2018)
    coefs = np.linalg.lstsq(
        list(training_features.values()),
        [sales_by_pair[pair].get(201902, 0) for pair in training_features],
    )[0]
    forecasts = {
        pair: float(coefs @ row) for pair, row in build_design_matrix(2019).items()
    }
    product_totals = {}
    for (_, product), tn in forecasts.items():
        product_totals[product] = product_totals.get(product, 0) + tn

    actual_df = regression.bottom_up_forecast_job(spark, sample_data, tmp_path)
    assert_same_rows(
        actual_df,
        [(*pair, tn, product_totals[pair[1]]) for pair, tn in forecasts.items()],
        1e-7,
    )
    assert_same_rows(
        Experiment(spark, tmp_path).read_forecast("bottom_up"),
        product_totals.items(),
        1e-7,
    )


def test_bottom_up_forecast_falls_back_to_twelve_month_mean_without_model(
    spark, tmp_path
):
    rows = [
        make_sale_row(201901, 1, 12.0, None),
        make_sale_row(201912, 1, 12.0, None),
        make_sale_row(201905, 1, 0.0, 7),
        make_sale_row(201812, 1, 5.0, 8),
    ]
    rows += [make_sale_row(202001, 1, 99.0, 7), make_sale_row(201912, 2, 1.0, 7)]
    data_dir = write_tables(tmp_path, sell_in=rows, forecast_targets=[(1,), (1,)])
    assert_same_rows(
        regression.bottom_up_forecast_job(spark, data_dir),
        [(None, 1, 2.0, 2.0), (7, 1, 0.0, 2.0)],
    )
