"""Quantile forecasts for the gradient-boosted trees.

MLlib's trees have no quantile loss, so the forecast distribution is estimated from a model's residuals over all
its training examples. Residuals are grouped by the series' recent volatility and measured on the label scale,
so a stable product gets a narrow prediction interval and a volatile one gets a wide, skewed interval.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.operators.examples import (
    build_path_examples,
    deviation,
    build_latest_examples,
    build_training_examples,
)
from tonnecast.operators.trees import TreeModel, predicted
from tonnecast.session import materialize

_RECENT_MONTHS = 6
_MIN_VOLATILITY = 1 / 256
_MIN_CLASS_SIZE = 50
_MAX_PARTITIONS = 2**31 - 1

# Midpoints of ten equal-probability bins, in percent. Each defines one path of a recursive forecast.
_PATH_PERCENTILES = tuple(range(5, 100, 10))


def _volatility_class() -> Column:
    """Bucket examples by recent mean absolute deviation from the level. New and inactive series get a separate class."""
    deviations = [deviation(-lag) for lag in range(_RECENT_MONTHS)]
    total, count = (
        " + ".join(map(template.format, deviations))
        for template in ("coalesce(abs({}), 0)", "nvl2({}, 1, 0)")
    )
    volatility = f"least(greatest(try_divide({total}, {count}), {_MIN_VOLATILITY}), 1)"
    return F.expr(f"IF(n_sold < 3 OR {count} = 0, 1, int(floor(log2({volatility}))))")


def _add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Split whole-stage codegen with a no-op coalesce, as the fused code would be too large to optimize."""
    return df.coalesce(_MAX_PARTITIONS)


def _with_class_and_prediction(
    examples: DataFrame, model: TreeModel, step: int
) -> DataFrame:
    """Add each example's volatility class as ``kind`` and the model's ``prediction``."""
    return predicted(
        _add_codegen_barrier(examples.withColumn("kind", _volatility_class())),
        model,
        step,
    )


@dataclass(frozen=True)
class BandedTrees:
    """A model for one forecast step, with residual percentiles 0 to 100 per volatility class.

    The None key holds the percentiles across all classes.
    """

    model: TreeModel
    step: int
    percentiles: dict[int | None, list[float]]

    @staticmethod
    def of(model: TreeModel, series: DataFrame, step: int) -> "BandedTrees":
        """Compute the model's residual percentiles per volatility class.

        Residuals are binned at three decimals so that each histogram stays small regardless of the example count.
        """
        examples = _with_class_and_prediction(
            build_training_examples(series, step), model, step
        )
        residual = (
            F.rint(1000 * (F.asinh(F.expr(deviation(step))) - F.col("prediction")))
            / 1000
        )
        histogram = examples.groupBy("kind", residual.alias("residual")).count()
        percentile_agg = F.percentile(
            "residual", [percent / 100 for percent in range(101)], F.col("count")
        )
        class_stats = (
            histogram.rollup("kind").agg(percentile_agg, F.sum("count")).collect()
        )
        percentiles = {
            class_id: sorted(values)
            for class_id, values, n in class_stats
            if class_id is None or n >= _MIN_CLASS_SIZE
        }
        return BandedTrees(model, step, percentiles)

    def applied_to(self, examples: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Add the prediction in tonnes as ``mean_tn``, and the ``quantiles`` at ``levels``, given in percent."""

        def build_residuals_sql(class_id: int | None) -> str:
            return f"array({', '.join(f'{(self.percentiles.get(class_id) or [0] * 101)[level]}D' for level in levels)})"

        residuals_by_class = F.expr(build_residuals_sql(None))
        for class_id in self.percentiles.keys() - {None}:
            residuals_by_class = F.when(
                F.col("kind") == class_id, F.expr(build_residuals_sql(class_id))
            ).otherwise(residuals_by_class)
        predictions_df = _with_class_and_prediction(examples, self.model, self.step)
        quantiles = F.expr(
            "transform(residuals, residual -> (level + sinh(prediction + residual)) * unit)"
        )
        forecast_cols = {
            "mean_tn": F.expr("(level + sinh(prediction)) * unit"),
            "quantiles": quantiles,
        }
        return predictions_df.withColumn("residuals", residuals_by_class).withColumns(
            forecast_cols
        )


def direct_quantiles(
    series: DataFrame, model: BandedTrees, levels: Sequence[int]
) -> DataFrame:
    """Forecast each series' ``mean_tn`` and ``quantiles`` at the model's ``step``."""
    quantiles_df = model.applied_to(build_latest_examples(series), levels)
    return quantiles_df.select(
        *series.drop("history").columns,
        F.lit(model.step).alias("step"),
        "mean_tn",
        "quantiles",
    )


def _order_statistics(array_col: str, count: int, levels: Sequence[int]) -> Column:
    """Compute the percentiles of a sorted array of ``count`` equally likely outcomes."""
    index_pairs = (
        (max((level * count - 1) // 100, 0), min(level * count // 100, count - 1))
        for level in levels
    )
    return F.expr(
        f"array({', '.join(f'({array_col}[{low}] + {array_col}[{high}]) / 2' for low, high in index_pairs)})"
    )


def recursive_quantiles(
    series: DataFrame, model: BandedTrees, horizon: int, levels: Sequence[int]
) -> DataFrame:
    """Forecast ``mean_tn`` and ``quantiles`` up to ``horizon`` by applying a one-month-ahead model recursively.

    Ten equally likely values of each forecast are fed back into the model. Each yields ten outcomes, and those
    hundred form the next step's distribution. ``mean_tn`` is computed by feeding back only the point forecasts.
    """
    keys = series.drop("history").columns
    forecasts_df = direct_quantiles(series, model, levels)
    first_step_df = model.applied_to(build_latest_examples(series), _PATH_PERCENTILES)
    paths_df = first_step_df.select(
        *series.columns, F.array_prepend("quantiles", F.col("mean_tn")).alias("month_1")
    )
    for step in range(2, horizon + 1):
        paths_df = materialize(paths_df)
        month_cols = [f"month_{prior_step}" for prior_step in range(1, step)]
        grouped_predictions = model.applied_to(
            _add_codegen_barrier(build_path_examples(paths_df, month_cols)),
            _PATH_PERCENTILES,
        ).groupBy(*keys)
        pooled_df = grouped_predictions.agg(
            F.expr("max(IF(path = 0, mean_tn, NULL)) AS mean_tn"),
            F.expr(
                "sort_array(flatten(collect_list(IF(path > 0, quantiles, NULL)))) AS outcomes"
            ),
        )
        output_quantiles, path_quantiles = (
            _order_statistics("outcomes", len(_PATH_PERCENTILES) ** 2, percents)
            for percents in (levels, _PATH_PERCENTILES)
        )
        forecasts_df = forecasts_df.union(
            pooled_df.select(*keys, F.lit(step), "mean_tn", output_quantiles)
        )
        next_month_values = F.array_prepend(path_quantiles, F.col("mean_tn")).alias(
            f"month_{step}"
        )
        paths_df = paths_df.join(pooled_df.select(*keys, next_month_values), keys)
    return forecasts_df
