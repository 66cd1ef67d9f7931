"""Backtest the naive baselines at earlier cutoffs to rank them, ensemble them and estimate error quantiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import (
    HORIZON,
    ORIGIN,
    QUANTILE_LEVELS,
    SEASON,
    VALIDATION_WINDOWS,
)
from tonnecast.functions.periods import (
    month_start_date,
    shift_month,
    validation_cutoffs,
)
from tonnecast.operators import quantiles
from tonnecast.operators.ensemble import Blend, best_blend, leaderboard
from tonnecast.operators.naive import (
    BASELINES,
    compute_naive_forecasts,
    unpivot_baselines,
)
from tonnecast.operators.panel import explode_cutoffs
from tonnecast.operators.selection import MEASURES, Measure, forward_selection
from tonnecast.plans import inputs
from tonnecast.session import materialize, run_concurrently, create_local_dataframe
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.model_store import ModelStore

# Errors are compared at six decimal places so that floating-point noise cannot break ties.
_ERROR_DECIMALS = 6

# Error metrics supported for optimizing the ensemble weights.
METRICS = ("rmse", "mae")

# Smallest actual value allowed as the denominator of a relative error.
_MIN_ACTUAL = 1e-6


def _backtest_at_cutoffs(
    spark: SparkSession, data_dir: str, cutoffs: list[int], horizon: int, last: int
) -> DataFrame:
    """Return the naive forecasts for each cutoff, with actuals through the month ``last``."""
    panel = inputs.target_panel(
        spark, data_dir, shift_month(min(cutoffs), 1 - SEASON), last
    )
    return compute_naive_forecasts(
        explode_cutoffs(panel, cutoffs), range(1, horizon + 1)
    )


def _validation_and_origin_forecasts(
    spark: SparkSession,
    data_dir: str,
    origin: int,
    horizon: int,
    windows: int,
    last: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the validation forecasts and the origin forecasts, reading the sales data only once."""
    cutoffs = [*validation_cutoffs(origin, horizon, windows), origin]
    forecasts = materialize(
        _backtest_at_cutoffs(spark, data_dir, cutoffs, horizon, last)
    )
    is_origin = F.col("cutoff") == month_start_date(origin)
    return forecasts.filter(~is_origin), forecasts.filter(is_origin)


def _complete_cases(forecasts: DataFrame) -> DataFrame:
    """Return the rows that have an actual value and a forecast from all three baselines."""
    return forecasts.filter("tn_last IS NOT NULL AND actual IS NOT NULL").select(
        *BASELINES.values(), "actual"
    )


def backtest_baselines(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Return each baseline's forecasts at the validation cutoffs, along with the actual sales."""
    forecasts = _backtest_at_cutoffs(
        spark, data_dir, validation_cutoffs(origin, horizon, windows), horizon, origin
    )
    key_cols = ["product_id", "cutoff", "step", "period"]
    unpivoted_df = unpivot_baselines(
        forecasts.filter(F.isnotnull("actual")), [*key_cols, "actual"]
    )
    return unpivoted_df.select("model", *key_cols, "tn", "actual")


def baseline_leaderboard(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Score and rank the baselines on the same validation cases."""
    forecasts = _backtest_at_cutoffs(
        spark, data_dir, validation_cutoffs(origin, horizon, windows), horizon, origin
    )
    return leaderboard(_complete_cases(forecasts), BASELINES)


def ensemble_weights(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Return the baseline weights that minimize the validation error for each metric."""
    forecasts = _backtest_at_cutoffs(
        spark, data_dir, validation_cutoffs(origin, horizon, windows), horizon, origin
    )
    cases = materialize(_complete_cases(forecasts))
    blends = run_concurrently(
        spark, [partial(best_blend, cases, BASELINES, metric) for metric in METRICS]
    )
    rows = [
        (metric, model, weight, blend.model_errors[model], blend.error)
        for metric, blend in zip(METRICS, blends)
        for model, weight in blend.weights.items()
        if blend.model_errors
    ]
    ddl = "metric string, model string, weight double, model_error double, ensemble_error double"
    return create_local_dataframe(spark, rows, ddl)


def ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    metric: str = "rmse",
) -> DataFrame:
    """Write ``naive_blend_<metric>.csv`` using the blend with the lowest validation error, and save its weights."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {METRICS}")
    experiment = Experiment(spark, output)
    name = f"naive_blend_{metric}"
    validation_df, origin_df = _validation_and_origin_forecasts(
        spark, data_dir, origin, horizon, windows, origin
    )
    blend = best_blend(_complete_cases(validation_df), BASELINES, metric)
    parameters = {
        "origin": origin,
        "horizon": horizon,
        "windows": windows,
        "metric": metric,
    }
    ModelStore(spark, experiment.path("models", name)).save(vars(blend), parameters)
    forecast = origin_df.filter(f"step = {horizon} AND tn_last IS NOT NULL").select(
        "product_id",
        *BASELINES.values(),
        *[F.lit(weight).alias(f"w_{model}") for model, weight in blend.weights.items()],
        blend.applied_to(BASELINES).alias("tn"),
    )
    return experiment.publish(forecast, name)


def greedy_ensemble_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    measure: str | Measure = "median_relative_error",
    rounds: int = 25,
) -> DataFrame:
    """Blend the baselines by forward selection on the validation months with sales, and write ``greedy_blend.csv``.

    ``measure`` is median_relative_error, rmse, mae, total_error_rate, or a custom callable. The weights are
    saved and each round is reported. Without validation cases, no blend is fitted and the forecast is empty.
    """
    if not callable(measure) and measure not in MEASURES:
        raise ValueError(
            f"unknown measure {measure!r}; choose from {', '.join(MEASURES)}"
        )
    experiment = Experiment(spark, output)
    validation_df, origin_df = _validation_and_origin_forecasts(
        spark, data_dir, origin, horizon, windows, origin
    )
    cases = _complete_cases(validation_df).filter(F.col("actual") >= _MIN_ACTUAL)
    selection = forward_selection(
        cases, BASELINES, MEASURES.get(measure, measure), rounds
    )
    experiment.report(
        "greedy_rounds",
        rounds=[{"model": model, "score": score} for model, score in selection.rounds],
    )
    parameters = {
        "origin": origin,
        "horizon": horizon,
        "windows": windows,
        "measure": measure,
        "rounds": rounds,
    }
    store = ModelStore(spark, experiment.path("models", "greedy_blend"))
    store.save(selection.blend and vars(selection.blend), parameters)

    blend = selection.blend or Blend(dict.fromkeys(BASELINES, 0.0))
    forecast = origin_df.filter(f"step = {horizon} AND tn_last IS NOT NULL").select(
        "product_id",
        blend.applied_to(BASELINES).alias("tn"),
        *[F.lit(weight).alias(f"w_{model}") for model, weight in blend.weights.items()],
        F.lit(blend.error).cast("double").alias("score"),
    )
    return experiment.publish(forecast.filter("score IS NOT NULL"), "greedy_blend")


def forecast_quantiles(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Return the 12-month mean forecast with nine quantiles, based on validation errors pooled over all series."""
    validation_df, origin_df = _validation_and_origin_forecasts(
        spark, data_dir, origin, horizon, windows, origin
    )
    means_df = origin_df.filter(F.isnotnull("tn_mean")).withColumnRenamed(
        "tn_mean", "mean_tn"
    )
    quantiles_df = quantiles.with_quantiles(
        means_df, quantiles.compute_scaled_errors(validation_df, "tn_mean")
    )
    return quantiles_df.select(
        "product_id", "step", "period", "mean_tn", *[f"q{q}" for q in QUANTILE_LEVELS]
    )


def quantile_calibration(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Compute the empirical coverage of the validation quantiles on the months after the origin."""
    last = shift_month(origin, horizon)
    validation_errors, test_errors = (
        quantiles.compute_scaled_errors(forecasts, "tn_mean", _ERROR_DECIMALS)
        for forecasts in _validation_and_origin_forecasts(
            spark, data_dir, origin, horizon, windows, last
        )
    )
    return quantiles.evaluate_calibration(
        validation_errors, test_errors, range(1, horizon + 1)
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Compute approximate quantiles of the mean forecast's scaled errors over all targets and past months."""
    panel = inputs.target_panel(spark, data_dir, last=origin)
    forecasts = quantiles.forecast_rolling_mean(panel, range(1, horizon + 1))
    return quantiles.sketched_quantiles(
        quantiles.compute_scaled_errors(forecasts, "tn_mean", _ERROR_DECIMALS)
    )
