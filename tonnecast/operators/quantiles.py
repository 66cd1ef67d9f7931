"""Forecast quantiles estimated from historical errors.

Each series has only a few validation errors, so errors are normalized by the series' ``scale`` and
pooled across all series for each step. The pooled quantiles are then rescaled per series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.defaults import QUANTILE_LEVELS, SEASON
from tonnecast.functions.periods import month_index
from tonnecast.operators.ranking import exact_quantiles
from tonnecast.session import create_local_dataframe


def compute_scaled_errors(
    forecasts: DataFrame, forecast_col: str, decimals: int | None = None
) -> DataFrame:
    """Add ``error``, the forecast error divided by ``scale``.

    Rows without an actual or a positive scale are dropped.
    """
    error = (F.col("actual") - F.col(forecast_col)) / F.col("scale")
    if decimals is not None:
        error = F.round(error, decimals)
    return forecasts.filter("actual IS NOT NULL AND scale > 0").withColumn(
        "error", error
    )


def with_quantiles(
    forecasts: DataFrame, errors: DataFrame, levels: Sequence[int] = QUANTILE_LEVELS
) -> DataFrame:
    """Add quantile columns (e.g. ``q10``) around ``mean_tn``; null for steps with no error samples."""
    grouped_quantiles = exact_quantiles(errors, "error", levels, ["step"]).groupBy(
        "step"
    )
    quantile_lookup = grouped_quantiles.agg(
        F.map_from_entries(F.collect_list(F.struct("level", "quantile"))).alias("pool")
    )
    quantile_cols = {
        f"q{level}": F.expr(f"mean_tn + scale * pool[{level}]") for level in levels
    }
    # Safe to broadcast: the lookup has one row per step.
    return (
        forecasts.join(F.broadcast(quantile_lookup), "step", "left")
        .withColumns(quantile_cols)
        .drop("pool")
    )


def evaluate_calibration(
    train_errors: DataFrame,
    test_errors: DataFrame,
    steps: Sequence[int],
    levels: Sequence[int] = QUANTILE_LEVELS,
) -> DataFrame:
    """Compute the training error quantile and its coverage of the test errors, per step and level."""
    grid = [(step, level) for step in steps for level in levels]
    thresholds = create_local_dataframe(
        train_errors.sparkSession, grid, "step int, level int"
    ).join(
        exact_quantiles(train_errors, "error", levels, ["step"]),
        ["step", "level"],
        "left",
    )
    # Safe to broadcast: one row per step and level. The union retains thresholds with no test errors.
    errors_with_thresholds = test_errors.select("step", "error").join(
        F.broadcast(thresholds), "step"
    )
    return (
        errors_with_thresholds.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("step", "level", F.col("quantile").alias("threshold"))
        .agg(
            F.count("error").alias("n_test"),
            F.avg((F.col("error") <= F.col("quantile")).cast("int")).alias("coverage"),
        )
    )


def forecast_rolling_mean(panel: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Return a twelve-month rolling mean forecast for every series and month, with each step's actual."""
    product_window = Window.partitionBy("product_id").orderBy("month")
    trailing_year_window = product_window.rangeBetween(1 - SEASON, 0)
    step_actuals = [
        F.struct(
            F.lit(step).alias("step"),
            F.max("tn").over(product_window.rangeBetween(step, step)).alias("actual"),
        )
        for step in steps
    ]
    backtest = panel.withColumn("month", month_index("period")).select(
        "product_id",
        F.col("period").alias("cutoff"),
        F.avg("tn").over(trailing_year_window).alias("tn_mean"),
        F.avg(F.abs("tn")).over(trailing_year_window).alias("scale"),
        F.array(*step_actuals).alias("outcomes"),
    )
    return backtest.select("*", F.inline("outcomes")).drop("outcomes")


def sketched_quantiles(
    errors: DataFrame, levels: Sequence[int] = QUANTILE_LEVELS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate each step's error quantiles using mergeable sketches.

    The relative rank error is at most ``1 / accuracy``.
    """
    approx_quantiles = F.percentile_approx(
        "error", [level / 100 for level in levels], accuracy
    )
    step_quantiles = errors.groupBy("step").agg(
        F.count("*").alias("n_errors"), approx_quantiles.alias("quantiles")
    )
    exploded_levels = F.explode(
        F.map_from_arrays(F.lit(list(levels)), "quantiles")
    ).alias("level", "quantile")
    return step_quantiles.select("*", exploded_levels).select(
        "step", "level", "n_errors", "quantile"
    )
