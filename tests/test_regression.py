"""Tests for the lag regression against a NumPy reference implementation."""

import math
import random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_monthly_sales,
    snapshot_mtimes,
    sql_rows,
    target_series,
    values_through_month,
    write_tables,
)
from tonnecast.functions.periods import month_start_date, shift_month
from tonnecast.models.student import critical_t, two_sided_p_value
from tonnecast.operators import regression as operators
from tonnecast.operators.regression import FEATURES, TERMS
from tonnecast.plans import regression
from tonnecast.sources.experiment import Experiment


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(f"{request.param}_data")


def lag_row(monthly_sales: dict, month: int) -> list[float] | None:
    values = values_through_month(monthly_sales, month)
    return (
        [1.0, *values[:-13:-1]]
        if month in monthly_sales and len(values) >= 12
        else None
    )


def build_training_data(
    series: dict, data_dir: str, cohort: str = "main", cutoff: int = 201912
):
    cohort_products = {
        row[0]
        for row in sql_rows(
            data_dir,
            f"SELECT product_id FROM training_cohorts WHERE cohort = '{cohort}'",
        )
    }
    anchor_month = cutoff - 100
    design = []
    labels = []
    for product in sorted(cohort_products & series.keys()):
        future_values = [
            tn
            for month, tn in series[product].items()
            if anchor_month < month <= cutoff
        ]
        if lag_row(series[product], anchor_month) and len(future_values) >= 2:
            design.append(lag_row(series[product], anchor_month))
            labels.append(future_values[1])
    return np.array(design), np.array(labels)


def reference_predictions(
    series: dict, data_dir: str, cohort: str = "main", cutoff: int = 201912
) -> dict[int, float]:
    design, labels = build_training_data(series, data_dir, cohort, cutoff)
    if len(labels) < 14 or np.linalg.matrix_rank(design) < 13:
        return {}
    coefs = np.linalg.lstsq(design, labels)[0]
    feature_rows = {
        product: lag_row(monthly_sales, cutoff)
        for product, monthly_sales in series.items()
    }
    return {product: float(coefs @ row) for product, row in feature_rows.items() if row}


def forecasts(series: dict, data_dir: str) -> list[tuple]:
    predicted = reference_predictions(series, data_dir)
    recent_sales = {
        product: [tn for m, tn in monthly_sales.items() if m // 100 == 2019]
        for product, monthly_sales in series.items()
    }
    return [
        (
            (product, predicted[product], "regression")
            if product in predicted
            else (product, np.mean(values), "mean")
        )
        for product, values in recent_sales.items()
        if values
    ]


def test_lag_regression_job_and_noisy_variant_match_reference(spark, data, tmp_path):
    series = target_series(data)
    expected = forecasts(series, data)
    assert_same_rows(
        regression.lag_regression_job(spark, data, tmp_path), expected, 1e-8
    )
    experiment = Experiment(spark, tmp_path)
    models = [model for *_, model in expected]
    assert experiment.read_report("regression_models") == {
        m: models.count(m) for m in ("regression", "mean")
    }
    assert list(experiment.read_report("regression_summary")["terms"]) == TERMS

    mtimes_before = snapshot_mtimes(tmp_path / "regression.csv")
    noisy_rows = regression.lag_regression_noisy_job(spark, data, tmp_path).collect()
    noisy_series = {
        row.product_id: dict(zip(series[row.product_id], row.noisy_series))
        for row in noisy_rows
    }
    assert all(
        len(row.noisy_series) == len(values_through_month(series[row.product_id]))
        for row in noisy_rows
    )
    assert_same_rows(
        [row[:3] for row in noisy_rows], forecasts(noisy_series, data), 1e-8
    )
    assert_same_rows(
        experiment.read_forecast("regression_noisy_0.3"),
        [row[:2] for row in noisy_rows],
    )
    assert snapshot_mtimes(tmp_path / "regression.csv") == mtimes_before


def test_coefficients(spark, data):
    design, labels = build_training_data(target_series(data), data)
    coefs, [ssr], *_ = np.linalg.lstsq(design, labels)
    dof = len(labels) - 13
    std_errors = np.sqrt(np.linalg.inv(design.T @ design).diagonal() * ssr / dof)
    t_critical = critical_t(0.95, dof)
    expected = [
        (
            term,
            coef,
            se,
            coef / se,
            round(two_sided_p_value(coef / se, dof), 3),
            coef - t_critical * se,
            coef + t_critical * se,
        )
        for term, coef, se in zip(TERMS, coefs.tolist(), std_errors.tolist())
    ]
    assert_same_rows(regression.regression_coefficients(spark, data), expected, 1e-7)


@pytest.mark.parametrize(
    ("freedom", "bound"),
    [(1, 12.7062047362), (2, 4.3026527297), (30, 2.0422724563), (10**10, 1.9599639848)],
)
def test_students_t_matches_tabulated_values(freedom, bound):
    assert critical_t(0.95, freedom) == pytest.approx(bound, rel=1e-9)
    assert [two_sided_p_value(t, freedom) for t in (0, -bound, 1e12)] == pytest.approx(
        [1, 0.05, 0], abs=1e-9
    )


@pytest.mark.usefixtures("as_if_large")
def test_fit_report(spark, data):
    design, labels = build_training_data(target_series(data), data)
    residuals = labels - design @ np.linalg.lstsq(design, labels)[0]
    n, ssr = len(labels), residuals @ residuals
    r2 = 1 - ssr / (n * labels.var())
    log_lik = -n / 2 * (math.log(2 * math.pi * ssr / n) + 1)
    skew, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    expected = (
        n,
        r2,
        1 - (1 - r2) * (n - 1) / (n - 13),
        r2 / 12 / ((1 - r2) / (n - 13)),
        log_lik,
        26 - 2 * log_lik,
        13 * math.log(n) - 2 * log_lik,
        (np.diff(residuals) ** 2).sum() / ssr,
        skew,
        kurtosis,
        n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
    )
    assert_same_rows(regression.regression_fit_report(spark, data), [expected], 1e-7)


def test_cohort_comparison(spark, data):
    series, expected = target_series(data), []
    for (cohort,) in sql_rows(data, "SELECT DISTINCT cohort FROM training_cohorts"):
        predicted = reference_predictions(series, data, cohort)
        actual = {product: series[product].get(202002, 0) for product in predicted}
        total_abs_error = sum(
            abs(predicted[product] - tn) for product, tn in actual.items()
        )
        error_rate = total_abs_error / sum(actual.values()) if predicted else None
        expected.append(
            (
                cohort,
                len(build_training_data(series, data, cohort)[1]),
                len(predicted),
                error_rate,
            )
        )
    assert_same_rows(regression.compare_training_cohorts(spark, data), expected, 1e-7)


def test_backtest(spark, data):
    series = target_series(data)
    expected = [
        (
            month_start_date(cutoff),
            product,
            tn,
            series[product].get(shift_month(cutoff, 2)),
        )
        for cutoff in (201908, 201910)
        for product, tn in reference_predictions(series, data, cutoff=cutoff).items()
    ]
    assert_same_rows(regression.backtest_regression(spark, data), expected, 1e-8)


def test_saved_model_is_loaded_instead_of_refitted(spark, data, monkeypatch):
    fit_calls = []
    original_fit_one = operators.fit_one
    monkeypatch.setattr(
        operators,
        "fit_one",
        lambda train_df: fit_calls.append(1) or original_fit_one(train_df),
    )
    series = target_series(data)
    runs = [(1, "main", "trained"), (2, "main", "reused"), (3, "large", "trained")]
    expected = [
        (run, product, action, tn)
        for run, cohort, action in runs
        for product, tn in reference_predictions(series, data, cohort).items()
    ]
    assert_same_rows(regression.reuse_saved_model(spark, data), expected, 1e-8)
    assert len(fit_calls) == 2


def write_synthetic_cohort(data_dir, series) -> str:
    products = range(len(series))
    return write_tables(
        data_dir,
        sell_in=[
            row
            for product in products
            for row in make_monthly_sales(product, series[product])
        ],
        forecast_targets=[(product,) for product in products],
        training_cohorts=[(product, "main") for product in products],
    )


@pytest.mark.parametrize(
    "series",
    [
        [
            [random.Random(n * 99 + t).randint(1, 99) for t in range(24)]
            for n in range(13)
        ],
        [[n * n + (n + 1) * t for t in range(24)] for n in range(20)],
        [],
    ],
    ids=["thirteen rows", "straight lines", "no rows"],
)
def test_all_products_fall_back_to_mean_without_unique_fit(spark, tmp_path, series):
    data_dir = write_synthetic_cohort(tmp_path, series)
    expected = [
        (product, float(np.mean(values[12:])), "mean")
        for product, values in enumerate(series)
    ]
    assert_same_rows(regression.lag_regression_job(spark, data_dir), expected)
    assert_same_rows(
        regression.regression_coefficients(spark, data_dir),
        [(term, *[None] * 6) for term in TERMS],
    )
    assert_same_rows(
        regression.regression_fit_report(spark, data_dir), [(len(series), *[None] * 10)]
    )
    assert regression.reuse_saved_model(spark, data_dir).isEmpty()


def test_perfect_fit_has_coefficients_but_null_test_statistics(spark, tmp_path):
    rng = random.Random(2)
    data_dir = write_synthetic_cohort(
        tmp_path, [[rng.randint(1, 99) for _ in range(12)] * 2 for _ in range(20)]
    )
    coefs_df = regression.regression_coefficients(spark, data_dir).select(
        "term", "coef", "t_value", "p_value"
    )
    assert_same_rows(
        coefs_df, [(term, float(term == "tn_10"), None, None) for term in TERMS]
    )
    assert_same_rows(
        regression.regression_fit_report(spark, data_dir), [(20, *[None] * 10)]
    )


def test_fit_is_numerically_stable_with_one_extreme_outlier(spark):
    rng = np.random.default_rng(4)
    rows = rng.uniform(1, 2, (200, 13))
    rows[0] *= 1e7
    train_df = spark.createDataFrame(rows.tolist(), [*FEATURES, "clase"]).repartition(
        30
    )
    expected = np.linalg.lstsq(np.c_[np.ones(200), rows[:, :12]], rows[:, 12])[0]
    assert operators.fit_one(train_df).coefs == pytest.approx(expected, abs=1e-7)


def omnibus_statistic(skew: float, kurtosis: float, n: int) -> float:
    """Compute the D'Agostino-Pearson K-squared statistic using the textbook formulas."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * (beta - 1)) - 1)
    z_skew = math.asinh(y / math.sqrt(2 / (w**2 - 1))) / math.sqrt(math.log(w))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    sqrt_beta1 = (
        6
        * (n**2 - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z_kurtosis = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) / math.sqrt(2 / (9 * a))
    return z_skew**2 + z_kurtosis**2


def log_f_tail(f_stat: float, dof: int) -> float:
    """Return the log upper-tail probability of F(12, dof) by integrating the beta density up to x, with t = x u^(1/a)."""
    a, x = dof / 2, dof / (dof + 12 * f_stat)
    integral = np.mean((1 - x * ((np.arange(10**6) + 0.5) / 10**6) ** (1 / a)) ** 5)
    return (
        a * math.log(x)
        + math.log(integral / a)
        + math.lgamma(a + 6)
        - math.lgamma(a)
        - math.lgamma(6)
    )


def test_diagnostics_match_reference_for_every_cohort(spark, any_data):
    series, expected = target_series(any_data), []
    for (cohort,) in sql_rows(any_data, "SELECT DISTINCT cohort FROM training_cohorts"):
        design, labels = build_training_data(series, any_data, cohort)
        n, diagnostics = len(labels), [(None, None, None)] * 4
        if n >= 14 and np.linalg.matrix_rank(design) == 13:
            residuals = labels - design @ np.linalg.lstsq(design, labels)[0]
            skew, kurtosis = (
                np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
            )
            f_stat = (labels.var() / residuals.var() - 1) * (n - 13) / 12
            normality_stats = [
                n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
                omnibus_statistic(skew, kurtosis, n),
            ]
            test_results = [
                (f_stat, log_f_tail(f_stat, n - 13)),
                *((stat, -stat / 2) for stat in normality_stats),
            ]
            diagnostics = [
                (stat, round(math.exp(log_p), 3), log_p / math.log(10))
                for stat, log_p in test_results
            ]
            diagnostics.append((np.linalg.cond(design), None, None))
        names = ("f", "jarque_bera", "omnibus", "condition_number")
        expected += [
            (cohort, name, n, *values) for name, values in zip(names, diagnostics)
        ]
    assert_same_rows(
        regression.regression_diagnostic_tests(spark, any_data), expected, 1e-6
    )
