"""Naive baseline forecasts that repeat or average past values, used to benchmark other models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import SEASON
from tonnecast.functions.periods import month_start_date, month_diff, shift_month
from tonnecast.functions.tonnes import exact_mean
from tonnecast.operators.panel import PRODUCT_KEY, explode_cutoffs

# Maps each baseline to its forecast column.
BASELINES = {"last": "tn_last", "mean": "tn_mean", "same_month": "tn_same_month"}


def _value_at(offset: int) -> Column:
    return F.expr(f"max(CASE WHEN offset = {offset} THEN tn END)")


def compute_naive_forecasts(
    panel: DataFrame, steps: Sequence[int], keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Compute all naive forecasts per series, ``cutoff`` and ``step`` in a single aggregation.

    ``panel`` must have the forecast origin in ``cutoff``. It may differ by series, and rows may be
    repeated for multiple cutoffs. Forecasts use only months up to and including their cutoff.

    * ``tn_last``: the value in the cutoff month.
    * ``tn_mean``: the mean of the observed values in the twelve months ending at the cutoff.
    * ``tn_year_ago``: the value twelve months before ``period``, the target month.
    * ``tn_same_month``: ``tn_year_ago``, falling back to ``tn_mean``.
    * ``tn_seasonal``: the latest year's value in the calendar month of ``period`` if there is one
      (``in_season``), otherwise the latest value regardless of age.
    * ``scale``: the mean absolute value over the same twelve months, for comparing errors across series.
    * ``actual``: the value in ``period``, if the panel has one.
    """
    offset, tn = F.col("offset"), F.col("tn")
    recent_tn = F.when(offset.between(1 - SEASON, 0), tn)
    step_structs = [
        F.struct(
            F.lit(step).alias("step"),
            _value_at((step - 1) % SEASON + 1 - SEASON).alias("seasonal"),
            _value_at(step).alias("actual"),
        )
        for step in steps
    ]
    summary = (
        panel.withColumn("offset", month_diff("period", "cutoff"))
        .groupBy(*keys, "cutoff")
        .agg(
            _value_at(0).alias("tn_last"),
            F.max_by(tn, F.when(offset <= 0, offset)).alias("latest"),
            exact_mean(recent_tn).alias("tn_mean"),
            exact_mean(F.abs(recent_tn)).alias("scale"),
            F.array(*step_structs).alias("steps"),
        )
    )
    return (
        summary.filter(F.isnotnull("latest"))
        .select("*", F.inline("steps"))
        .withColumn("tn_year_ago", F.when(F.col("step") <= SEASON, F.col("seasonal")))
        .selectExpr(
            *keys,
            "cutoff",
            "step",
            "add_months(cutoff, step) AS period",
            "tn_last",
            "tn_mean",
            "tn_year_ago",
            "coalesce(tn_year_ago, tn_mean) AS tn_same_month",
            "coalesce(seasonal, latest) AS tn_seasonal",
            "seasonal IS NOT NULL AS in_season",
            "scale",
            "actual",
        )
    )


def baseline_forecast(
    panel: DataFrame, model: str, origin: int, horizon: int
) -> DataFrame:
    """Return one baseline's ``tn`` for each product it can forecast, with the ``model`` used after any fallback."""
    start_month = origin if model == "last" else shift_month(origin, 1 - SEASON)
    recent_panel = panel.filter(F.col("period") >= month_start_date(start_month))
    forecasts = compute_naive_forecasts(
        explode_cutoffs(recent_panel, [origin]), [horizon]
    )
    is_fallback = F.isnull("tn_year_ago") & F.lit(model == "same_month")
    return forecasts.filter(F.isnotnull(BASELINES[model])).select(
        "product_id",
        F.col(BASELINES[model]).alias("tn"),
        F.when(is_fallback, "mean").otherwise(model).alias("model"),
    )


def unpivot_baselines(forecasts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the baselines into ``model`` and ``tn``, keeping ``id_cols`` and dropping null forecasts."""
    value_cols = [F.col(column).alias(model) for model, column in BASELINES.items()]
    return forecasts.unpivot(list(id_cols), value_cols, "model", "tn").filter(
        F.isnotnull("tn")
    )
