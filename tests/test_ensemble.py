"""Tests comparing ensemble weights with a grid search, and approximate aggregates with exact values."""

import bisect
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, sql_rows
from tonnecast.operators.ensemble import best_blend, identity_column_map
from tonnecast.plans import (
    baselines_sql,
    products,
    products_sql,
    validation,
    validation_sql,
)

METRICS = {
    "rmse": lambda errors: np.sqrt((errors**2).mean(axis=0)),
    "mae": lambda errors: np.abs(errors).mean(axis=0),
}


def assert_optimal_weights(weights, errors: np.ndarray, metric: str) -> float:
    """Assert that the weights are no worse than a grid search, within tolerance, and return their error."""
    n_models = errors.shape[1]
    steps = 100 if n_models == 3 else 12
    grid = [
        (*w, steps - sum(w))
        for w in product(range(steps + 1), repeat=n_models - 1)
        if sum(w) <= steps
    ]
    blend_error = METRICS[metric](errors @ weights)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert blend_error <= METRICS[metric](errors).min() * (1 + 1e-12)
    assert (
        blend_error
        <= METRICS[metric](errors @ np.transpose(grid) / steps).min() * 1.001 + 1e-9
    )
    return blend_error


def edge_case_errors() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(6)
    base_errors = rng.normal(size=(300, 3)) * [1, 2, 3] + rng.normal(size=(300, 1))
    return {
        "one giant": np.vstack([base_errors, rng.normal(size=(2, 3)) * 1e5]),
        "twins": base_errors[:, [0, 0, 2]],
        "a perfect model": base_errors * [1, 0, 1],
        "a perfect blend": np.array([[1.0, -3.0, 5.0]]),
        "no errors": np.zeros((4, 3)),
        "five models": rng.standard_t(2, (200, 5)),
    }


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("name", edge_case_errors())
def test_best_blend_finds_optimal_weights(spark, name, metric):
    errors = edge_case_errors()[name]
    models = [f"m{index}" for index in range(errors.shape[1])]
    cases_df = spark.createDataFrame(
        [(*row, 0.0) for row in errors.tolist()], [*models, "actual"]
    )
    blend = best_blend(cases_df.coalesce(1), identity_column_map(models), metric)
    assert blend.error == pytest.approx(
        assert_optimal_weights(list(blend.weights.values()), errors, metric), abs=1e-6
    )


def test_weight_search_does_not_explode_rows(spark, monkeypatch):
    errors = edge_case_errors()["five models"]
    rows = [(*row, 0.0) for row in errors.tolist()] + [(None, *[1.0] * 5)]
    cases_df = spark.createDataFrame(rows, [*"abcde", "actual"]).repartition(
        4, F.col("a") > 1
    )
    plans = []
    original_collect = type(cases_df).collect
    monkeypatch.setattr(
        type(cases_df),
        "collect",
        lambda df: plans.append(df._jdf.queryExecution()) or original_collect(df),
    )
    blend = best_blend(cases_df, identity_column_map("abcde"), "mae")
    assert blend.error == pytest.approx(
        assert_optimal_weights(list(blend.weights.values()), errors, "mae")
    )
    assert plans and not any(
        "Generate" in plan.optimizedPlan().toString() for plan in plans
    )


def test_baseline_blends(spark, any_data):
    cases = np.array(sql_rows(any_data, validation_sql.VALIDATION_CASES)).reshape(-1, 4)
    errors = cases[:, :3] - cases[:, 3:]
    weight_rows = sorted(validation.ensemble_weights(spark, any_data).collect())
    assert len(weight_rows) == (6 if len(cases) else 0)
    for metric in {row.metric for row in weight_rows}:
        _, models, weights, model_errors, blend_errors = zip(
            *(row for row in weight_rows if row.metric == metric)
        )
        assert models == ("last", "mean", "same_month")
        assert model_errors == pytest.approx(METRICS[metric](errors))
        assert blend_errors == pytest.approx(
            [assert_optimal_weights(weights, errors, metric)] * 3
        )

    weights = [row.weight for row in weight_rows if row.metric == "rmse"]
    baselines_query = f"""
        SELECT product_id, a.tn, b.tn, c.tn FROM ({baselines_sql.LAST_VALUE_FORECAST}) a
        JOIN ({baselines_sql.MEAN_FORECAST}) b USING (product_id)
        JOIN ({baselines_sql.SAME_MONTH_FORECAST}) c USING (product_id)
    """
    expected = [
        (*row, *weights, float(np.dot(row[1:], weights)))
        for row in sql_rows(any_data, baselines_query)
    ]
    assert_same_rows(validation.ensemble_forecast(spark, any_data), expected)


def test_empty_input_gives_equal_weights(spark):
    cases_df = spark.createDataFrame([], "a double, b double, actual double")
    assert best_blend(cases_df, identity_column_map("ab")).weights == {
        "a": 0.5,
        "b": 0.5,
    }


def test_approx_active_customers_are_close_to_exact_counts(spark, any_data):
    exact_counts = {
        row[:2]: row[2]
        for row in sql_rows(any_data, products_sql.EXACT_ACTIVE_CUSTOMERS)
    }
    estimates = products.approx_active_customers(spark, any_data).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    assert all(
        abs(row[2] - exact_counts[row[:2]]) <= max(0.05 * exact_counts[row[:2]], 1)
        for row in estimates
    )


def test_approx_error_quantiles_are_within_rank_tolerance(spark, any_data):
    errors = sql_rows(any_data, validation_sql.ALL_SCALED_ERRORS)
    estimates = validation.approx_error_quantiles(spark, any_data).collect()
    assert len(estimates) == 9 * len({step for step, _ in errors})
    for step, percentile, n_errors, quantile in estimates:
        step_errors = sorted(
            error for error_step, error in errors if error_step == step
        )
        rank = len(step_errors) * percentile / 100
        tolerance = len(step_errors) / 1000 + 1
        assert n_errors == len(step_errors)
        assert (
            bisect.bisect_left(step_errors, quantile) - tolerance
            <= rank
            <= bisect.bisect_right(step_errors, quantile) + tolerance
        )
