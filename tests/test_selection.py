"""Tests for forward selection against a greedy reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, target_series
from tonnecast.functions.periods import shift_month
from tonnecast.operators.ensemble import identity_column_map
from tonnecast.operators.selection import make_aggregate_measure, forward_selection
from tonnecast.plans.automatic import auto_leaderboard
from tonnecast.plans.validation import greedy_ensemble_job
from tonnecast.session import create_local_dataframe
from tonnecast.sources.experiment import Experiment

MODELS = ("last", "mean", "same_month")


def baseline_forecasts(
    monthly_sales: dict[int, float], cutoff: int, step: int
) -> list[float]:
    mean = np.mean(
        [tn for month, tn in monthly_sales.items() if cutoff - 100 < month <= cutoff]
    )
    return [
        monthly_sales[cutoff],
        mean,
        monthly_sales.get(shift_month(cutoff, step - 12), mean),
    ]


def test_greedy_ensemble_job_matches_reference(spark, any_data, tmp_path):
    series, selection_counts, rounds, expected = (
        target_series(any_data),
        np.zeros(3),
        [],
        [],
    )
    validation_rows = np.array(
        [
            [
                *baseline_forecasts(monthly_sales, cutoff, step),
                monthly_sales[cutoff + step],
            ]
            for monthly_sales in series.values()
            for cutoff in (201908, 201910)
            for step in (1, 2)
            if cutoff in monthly_sales and monthly_sales.get(cutoff + step, 0) >= 1e-6
        ]
    )
    for round_number in range(1, 26) if len(validation_rows) else ():
        blends = (
            validation_rows[:, :3] @ (selection_counts + np.eye(3)).T / round_number
        )
        scores = np.median(
            np.abs(blends - validation_rows[:, 3:]) / validation_rows[:, 3:], axis=0
        ).round(9)
        selection_counts[scores.argmin()] += 1
        rounds.append(
            (
                scores.min(),
                round_number,
                MODELS[scores.argmin()],
                selection_counts / round_number,
            )
        )
    if rounds:
        best_score, _, _, weights = min(rounds)
        active_series = {
            product: monthly_sales
            for product, monthly_sales in series.items()
            if 201912 in monthly_sales
        }
        expected = [
            (
                product,
                weights @ baseline_forecasts(monthly_sales, 201912, 2),
                *weights,
                best_score,
            )
            for product, monthly_sales in active_series.items()
        ]

    assert_same_rows(greedy_ensemble_job(spark, any_data, tmp_path), expected)
    experiment = Experiment(spark, tmp_path)
    assert [
        entry["model"] for entry in experiment.read_report("greedy_rounds")["rounds"]
    ] == [entry[2] for entry in rounds]
    assert_same_rows(
        experiment.read_forecast("greedy_blend"), [row[:2] for row in expected]
    )


def test_auto_leaderboard_blends_by_median_relative_error(spark, sample_data, tmp_path):
    auto_leaderboard(
        spark,
        sample_data,
        tmp_path,
        metric="median_relative_error",
        candidates=["theta"],
    )
    report = Experiment(spark, tmp_path).read_report(
        "auto_median_relative_error_validation"
    )
    assert report["error"] <= min(report["model_errors"].values()) and sum(
        report["weights"].values()
    ) == pytest.approx(1)


@pytest.mark.parametrize("blends_per_pass", [1, 64])
def test_custom_metric_with_tied_models_and_early_best_round(spark, blends_per_pass):
    validation_df = create_local_dataframe(
        spark,
        [(9.0, 9.0, 12.0, 10.0)],
        "twin double, low double, high double, actual double",
    )
    max_abs_error = make_aggregate_measure(lambda error, actual: F.max(F.abs(error)))
    selection = forward_selection(
        validation_df,
        identity_column_map(["twin", "low", "high"]),
        max_abs_error,
        6,
        blends_per_pass,
    )
    assert selection.rounds == [
        ("low", 1),
        ("high", 0.5),
        ("low", 0),
        ("low", 0.25),
        ("high", 0.2),
        ("low", 0),
    ]
    assert selection.blend.weights == {"twin": 0, "low": 2 / 3, "high": 1 / 3}
