"""Global gradient-boosted tree models, trained across all series and returned as MLlib models.

Every month of every series is a training example. The label is the deviation from the series' recent
level, transformed with the inverse hyperbolic sine. The transform keeps a single outlier from dominating
the loss and is inverted exactly when forecasting, so recurring peaks of any size can be learned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonnecast.defaults import SEASON, SEED, TREE_DEPTH, NUM_TREES
from tonnecast.operators.boosting import (
    boosted_trees,
    choose_boosting_partitions,
    sample_threshold_rows,
)
from tonnecast.operators.examples import (
    BatchExamples,
    count_examples,
    deviation,
    recent_mean,
    build_training_examples,
    choose_training_partitions,
)
from tonnecast.operators.per_series import MONTHS_PER_BATCH, batch_series
from tonnecast.session import cached, materialize, register_package_pickle_by_value

# MLlib does not accept nulls. This sentinel is below any typical scaled value, so one split isolates it.
_MISSING_VALUE = -9.0

# None represents a model with no training examples, which predicts zero deviation from the level.
TreeModel = GBTRegressionModel | None


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a gradient-boosted tree model."""

    trees: int = NUM_TREES
    depth: int = TREE_DEPTH
    learning_rate: float = 0.3
    smallest_leaf: int = 5


def _feature_expressions(step: int) -> list[str]:
    """Build the SQL expressions for the model's features.

    They cover recent lags and rolling means, the target month and its neighbours in the last two years,
    year-over-year differences, the calendar month and the series age.
    """

    def build_centered_mean(offset: int) -> str:
        window = [
            deviation(month) for month in (offset - 1, offset, offset + 1) if month <= 0
        ]
        total, count = (
            " + ".join(map(template.format, window))
            for template in ("coalesce({}, 0)", "nvl2({}, 1, 0)")
        )
        return f"try_divide({total}, {count})"

    last_year = -(-step % SEASON)
    two_years_ago = last_year - SEASON
    features = [
        *map(deviation, (0, -1, -2, last_year, two_years_ago)),
        *(
            f"{recent_mean(n_months)} / unit - level"
            for n_months in (3, SEASON, 2 * SEASON)
        ),
        build_centered_mean(last_year),
        build_centered_mean(two_years_ago),
        f"{deviation(0)} - {deviation(-SEASON)}",
        f"{deviation(last_year)} - {deviation(two_years_ago)}",
        f"month(add_months(anchor, {step}))",
        f"least(known, {SEASON})",
    ]
    return [f"coalesce({feature}, {_MISSING_VALUE}D)" for feature in features]


def _feature_vector(step: int) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(_feature_expressions(step))})")
    ).alias("features")


def _build_feature_arrays(
    own: BatchExamples, last_months: np.ndarray, step: int
) -> list[np.ndarray]:
    """Compute :func:`_feature_expressions` in NumPy for histories ending in the calendar months ``last_months``."""
    deviation_at = cache(own.deviation)
    last_year = -(-step % SEASON)
    two_years_ago = last_year - SEASON
    windows = (
        [deviation_at(month) for month in range(offset - 1, min(offset + 2, 1))]
        for offset in (last_year, two_years_ago)
    )
    with np.errstate(invalid="ignore"):
        features = [
            *map(deviation_at, (0, -1, -2, last_year, two_years_ago)),
            *(
                own.recent_mean(n_months) / own.unit - own.level
                for n_months in (3, SEASON, 2 * SEASON)
            ),
            *(
                np.nansum(window, axis=0) / (~np.isnan(window)).sum(axis=0)
                for window in map(np.array, windows)
            ),
            deviation_at(0) - deviation_at(-SEASON),
            deviation_at(last_year) - deviation_at(two_years_ago),
            (last_months[own.series] - own.before_end + step - 1) % 12 + 1,
            np.minimum(own.known, SEASON),
        ]
    return [
        np.where(np.isnan(feature), _MISSING_VALUE, feature) for feature in features
    ]


def _iter_history_batches(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return batch_series(
        list(chunk["history"].to_numpy(zero_copy_only=False)),
        len(chunk),
        MONTHS_PER_BATCH,
    )


def _iter_training_arrays(
    step: int, chunk: pa.RecordBatch
) -> Iterator[list[np.ndarray]]:
    """Yield feature and label arrays for all examples. Each input row holds a ``history`` and its last ``month``."""
    for row_indices, batch in _iter_history_batches(chunk):
        examples = BatchExamples(batch, step)
        yield [
            *_build_feature_arrays(
                examples, chunk["month"].to_numpy()[row_indices], step
            ),
            np.arcsinh(examples.deviation(step)),
        ]


def fit_trees(
    series: DataFrame,
    step: int,
    seed: int = SEED,
    settings: TreeSettings = TreeSettings(),
    fits: int = 1,
) -> TreeModel:
    """Fit a model that forecasts ``step`` months ahead on the materialized calendar histories of one cut-off.

    Training data that fits in one partition goes directly to MLlib. Larger data uses the packed implementation,
    which builds the same trees faster. ``fits`` is the number of concurrent fits; it affects only the
    partitioning, not the resulting trees.
    """
    n_examples = count_examples(series, step)
    if not n_examples:
        return None
    keys = series.drop("history").columns
    sorted_df = series.repartition(
        choose_training_partitions(n_examples), *keys
    ).sortWithinPartitions(*keys)
    label = F.asinh(F.expr(deviation(step))).alias("label")
    regressor = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.smallest_leaf,
        seed=seed,
    )
    if choose_training_partitions(n_examples) == 1:
        with cached(
            build_training_examples(sorted_df, step).select(
                _feature_vector(step), label
            )
        ) as training_df:
            return regressor.fit(training_df)

    columns = [
        *(
            F.expr(feature).alias(f"input_{index}")
            for index, feature in enumerate(_feature_expressions(step))
        ),
        label,
    ]
    sampled_positions = sample_threshold_rows(
        build_training_examples(sorted_df, step).select(
            *keys, F.col("place").alias("drawn")
        ),
        n_examples,
        seed,
    )
    sample_df = build_training_examples(
        series.join(F.broadcast(sampled_positions), keys), step
    ).filter("place = drawn")
    repartitioned_df = series.repartition(
        choose_boosting_partitions(series.sparkSession, n_examples, fits), *keys
    )
    histories = repartitioned_df.select("history", F.month("cutoff").alias("month"))
    return boosted_trees(
        histories,
        n_examples,
        sample_df.select(columns),
        regressor,
        partial(_iter_training_arrays, step),
    )


def _apply_model(model: TreeModel, features_df: DataFrame) -> DataFrame:
    return (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", F.lit(0))
    ).drop("features")


def predicted(examples: DataFrame, model: TreeModel, step: int) -> DataFrame:
    """Add the model's ``prediction``, on the transformed label scale."""
    return _apply_model(model, examples.select("*", _feature_vector(step)))


def _with_latest_features(
    series: DataFrame, steps: Sequence[int], months_past_cutoff: int = 0
) -> DataFrame:
    """Add ``unit``, ``level`` and an ``inputs_<step>`` feature array per step for the latest month of each history.

    ``months_past_cutoff`` is the number of months appended to the histories after the cut-off.
    """
    register_package_pickle_by_value()
    n_features = len(_feature_expressions(1))

    def add_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            (unit, level), features = np.empty((2, len(chunk))), np.empty(
                (len(steps), len(chunk), n_features)
            )
            for row_indices, batch in _iter_history_batches(chunk):
                examples = BatchExamples(batch)
                unit[row_indices], level[row_indices] = examples.unit, examples.level
                for step_features, step in zip(features, steps):
                    step_features[row_indices] = np.transpose(
                        _build_feature_arrays(
                            examples, chunk["month"].to_numpy()[row_indices], step
                        )
                    )
            feature_arrays = [
                pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * n_features, step_features.ravel()
                )
                for step_features in features
            ]
            yield pa.record_batch(
                [*chunk.drop_columns("month").columns, unit, level, *feature_arrays],
                schema.names,
            )

    added_fields = [
        "unit double",
        "level double",
        *(f"inputs_{step} array<double>" for step in steps),
    ]
    schema = StructType([*series.schema, *StructType.fromDDL(", ".join(added_fields))])
    return series.withColumn(
        "month", F.month(F.add_months("cutoff", months_past_cutoff))
    ).mapInArrow(add_features, schema)


def _with_next_step(rows: DataFrame, model: TreeModel, step: int) -> DataFrame:
    """Append the model's prediction, in tonnes, to the ``forecast`` of each row from :func:`_with_latest_features`."""
    forecast = F.expr("array_append(forecast, (level + sinh(prediction)) * unit)")
    features_df = rows.withColumn("features", array_to_vector(F.col(f"inputs_{step}")))
    return (
        _apply_model(model, features_df)
        .withColumn("forecast", forecast)
        .drop("prediction")
    )


def _with_empty_forecast(series: DataFrame) -> DataFrame:
    return series.withColumn("forecast", F.array().cast("array<double>"))


def direct_forecasts(series: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Build the ``forecast`` array with one model per step, each using only the observed history."""
    examples = _with_latest_features(
        _with_empty_forecast(series), range(1, len(models) + 1)
    )
    for step, model in enumerate(models, 1):
        examples = _with_next_step(examples, model, step)
    return examples.select(*series.drop("history").columns, "forecast")


def recursive_forecasts(series: DataFrame, model: TreeModel, horizon: int) -> DataFrame:
    """Build the ``forecast`` array by feeding a one-month-ahead model's predictions back into the history."""
    forecasts_df = _with_empty_forecast(series)
    for completed_steps in range(horizon):
        if completed_steps:
            # Materialize between steps; otherwise each chained step would hold a Python worker per task.
            forecasts_df = materialize(
                forecasts_df.withColumn(
                    "history",
                    F.array_append("history", F.get("forecast", completed_steps - 1)),
                )
            )
        forecasts_df = _with_next_step(
            _with_latest_features(forecasts_df, [1], completed_steps), model, 1
        ).select(*forecasts_df.columns)
    return forecasts_df.drop("history")
