"""Per-series model fitting.

Spark collects each series into one row and distributes the rows evenly across partitions. Each task
passes a few hundred series at a time to the model as a matrix, which is far cheaper than one pandas
group per series.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonnecast.defaults import HORIZON, SEASON
from tonnecast.functions.tonnes import clip_non_negative, is_finite
from tonnecast.models.arima import MAX_ORDERS, auto_arima, check_max_orders
from tonnecast.models.fixed_arima import check_order, fixed_arima, min_series_length
from tonnecast.models.likelihood_arima import likelihood_arima
from tonnecast.models.seasonal_naive import seasonal_naive
from tonnecast.models.smoothing import auto_smoothing
from tonnecast.models.theta import dynamic_theta
from tonnecast.operators.joins import union_with_label
from tonnecast.session import materialize, register_package_pickle_by_value

# Fit time scales with series count rather than bytes, so tasks are sized by count (about a minute each).
SERIES_PER_TASK = 25_000
MONTHS_PER_BATCH = 24_000

# Larger batches amortize the many small iterations a likelihood search spends on its slowest candidates.
_MONTHS_PER_LIKELIHOOD_BATCH = 120_000

# Smoothing optimizes each model form separately in small iterations, whose cost larger batches amortize.
_MONTHS_PER_JOINT_BATCH = 150_000

# Distinguishing seasonality from noise requires at least two full cycles.
MIN_SEASONAL_LENGTH = 2 * SEASON

NOT_FINITE_ERROR = "the forecast is not finite"

BatchModel = Callable[[np.ndarray], dict[str, Sequence]]

# Models that accept series with gaps and return a ``forecast`` and a ``spread`` for each step.
CALENDAR_MODELS = ("seasonal_naive", "smoothing", "theta")


def _fit_isolating_failures(model: BatchModel, batch: np.ndarray) -> list[dict]:
    """Apply the model to a batch. If it raises, bisect recursively to isolate the failing series."""
    n_series = batch.shape[1]
    try:
        with np.errstate(all="ignore"):
            fields = {
                name: np.asarray(values).tolist()
                for name, values in model(batch).items()
            }
        return [
            {"status": "ok"} | {name: fields[name][i] for name in fields}
            for i in range(n_series)
        ]
    except Exception as error:
        if n_series == 1:
            return [{"status": "failed", "error": f"{type(error).__name__}: {error}"}]
        return _fit_isolating_failures(
            model, batch[:, : n_series // 2]
        ) + _fit_isolating_failures(model, batch[:, n_series // 2 :])


def batch_series(
    series: list[np.ndarray], max_series: int, months: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch series by length in whole years, so each one's padding is independent of the others."""
    lengths = np.fromiter(map(len, series), int)
    padded_lengths = -(-np.maximum(lengths, 1) // SEASON) * SEASON
    for padded_length in np.unique(padded_lengths):
        bucket_indices = np.flatnonzero(padded_lengths == padded_length)
        batch_size = max(min(max_series, months // padded_length), 1)
        for indices in np.array_split(
            bucket_indices, math.ceil(len(bucket_indices) / batch_size)
        ):
            batch = np.full((padded_length, len(indices)), np.nan)
            data_mask = (
                np.arange(padded_length) >= padded_length - lengths[indices, None]
            )
            batch.T[data_mask] = np.concatenate(
                [series[index] for index in indices.tolist()]
            )
            yield indices, batch


def _map_histories(
    series: DataFrame, map_fn: Callable[[list[np.ndarray]], list[dict]], result_ddl: str
) -> DataFrame:
    """Replace each row's ``history`` with the output of ``map_fn``, whose schema is ``result_ddl``."""
    register_package_pickle_by_value()
    passthrough_schema = series.drop("history").schema
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            rows = map_fn(list(chunk["history"].to_numpy(zero_copy_only=False)))
            passthrough = chunk.drop_columns("history")
            results = pa.RecordBatch.from_pylist(rows, arrow_schema)
            yield pa.record_batch(
                passthrough.columns + results.columns,
                passthrough.column_names + results.column_names,
            )

    parallelism = series.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(series.count() / SERIES_PER_TASK))
    return series.repartition(n_partitions, *passthrough_schema.names).mapInArrow(
        map_partition, StructType([*passthrough_schema, *result_schema])
    )


def fit_batches(
    series: DataFrame,
    model: BatchModel,
    result_ddl: str,
    series_per_batch: int = MONTHS_PER_BATCH,
    months_per_batch: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Apply a batch model (see :mod:`tonnecast.models`) to the ``history`` column.

    ``result_ddl`` declares the fields the model returns per series. They replace ``history``,
    along with ``n_obs``, ``status`` (``ok`` or ``failed``) and ``error``. If the model raises for
    a series, its result fields are null and other series are unaffected.

    The rows are counted first to choose the partition count, so the input should be materialized.
    """

    def fit_histories(histories: list[np.ndarray]) -> list[dict]:
        rows = [{"n_obs": np.isfinite(history).sum()} for history in histories]
        for indices, batch in batch_series(
            histories, series_per_batch, months_per_batch
        ):
            for index, result in zip(indices, _fit_isolating_failures(model, batch)):
                rows[index] |= result
        return rows

    return _map_histories(
        series, fit_histories, f"n_obs int, status string, error string, {result_ddl}"
    )


def fit_together(series: DataFrame, models: Mapping[str, BatchModel]) -> DataFrame:
    """Fit several models in one pass, adding a struct of ``forecast``, ``spread`` and ``error`` per model.

    If a model raises or forecasts a non-finite value, its forecast is null and other models are unaffected.
    """

    def fit_histories(histories: list[np.ndarray]) -> list[dict]:
        rows = [{} for _ in histories]
        for indices, batch in batch_series(
            histories, len(histories), _MONTHS_PER_JOINT_BATCH
        ):
            for name, model in models.items():
                for index, result in zip(
                    indices, _fit_isolating_failures(model, batch.copy())
                ):
                    all_finite = all(map(math.isfinite, result.get("forecast", [])))
                    rows[index][name] = (
                        result if all_finite else {"error": NOT_FINITE_ERROR}
                    )
        return rows

    result_type = (
        "struct<forecast: array<double>, spread: array<double>, error: string>"
    )
    return _map_histories(
        series, fit_histories, ", ".join(f"{name} {result_type}" for name in models)
    )


def apply_to_each(series: DataFrame, model: Callable[[np.ndarray], float]) -> DataFrame:
    """Apply a function to each ordered series and return its result as ``tn``."""

    def apply_to_single_series(batch: np.ndarray) -> dict:
        values = batch[:, 0]
        return {"tn": [float(model(values[np.isfinite(values).argmax() :]))]}

    return fit_batches(series, apply_to_single_series, "tn double", series_per_batch=1)


def forecast_arima(
    series: DataFrame,
    seasonal: bool,
    horizon: int = HORIZON,
    max_orders=MAX_ORDERS,
    exact: bool = False,
) -> DataFrame:
    """Select an ARIMA model per gapless series; ``tn`` is the final forecast step, clipped at zero.

    A seasonal search excludes series that are too short. The ``exact`` likelihood is several times slower
    than the conditional likelihood; :func:`forecast_arima_intervals` returns the orders it selects.
    """
    check_max_orders(max_orders)
    if seasonal:
        series = series.where(F.size("history") >= MIN_SEASONAL_LENGTH)
    search_fn = likelihood_arima if exact else auto_arima
    model = partial(
        search_fn, horizon=horizon, seasonal=seasonal, max_orders=max_orders
    )
    months = _MONTHS_PER_LIKELIHOOD_BATCH if exact else MONTHS_PER_BATCH
    fitted = fit_batches(
        series,
        model,
        "arima_order array<int>, forecast array<double>",
        months_per_batch=months,
    )
    return fitted.withColumn(
        "tn", clip_non_negative(F.get("forecast", horizon - 1))
    ).drop("forecast")


def forecast_fixed_arima(
    series: DataFrame, order: Sequence[int], horizon: int = HORIZON
) -> DataFrame:
    """Fit a fixed-order ARIMA to each gapless series with enough history.

    ``tn`` is the final forecast step, clipped at zero.
    """
    check_order(order)
    model = partial(fixed_arima, order=tuple(order), horizon=horizon)
    eligible_series = series.where(F.size("history") >= min_series_length(order))
    fitted = fit_batches(
        eligible_series,
        model,
        "ar array<double>, ma array<double>, forecast array<double>",
    )
    return fitted.withColumn(
        "tn", clip_non_negative(F.get("forecast", horizon - 1))
    ).drop("forecast")


def forecast_arima_intervals(
    series: DataFrame, horizon: int = HORIZON, confidence: float = 0.95
) -> DataFrame:
    """Select an ARIMA model per gapless series by exact likelihood and compute a prediction interval.

    ``tn``, ``low`` and ``high`` are the forecast and interval bounds for the final step. The fitted model is
    returned in ``arima_order``, ``mu``, ``ar``, ``ma``, ``sigma2`` and ``log_lik``. A series without a fitted
    model has no interval, and a failed series falls back to its latest value.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"the confidence must lie between 0 and 1, got {confidence}")
    fit_fields = "arima_order: array<int>, mu: double, ar: array<double>, ma: array<double>, sigma2: double, log_lik: double"
    fitted = fit_batches(
        series.withColumn("latest", F.element_at("history", -1)),
        partial(likelihood_arima, horizon=horizon),
        f"forecast array<double>, spread array<double>, fit struct<{fit_fields}>",
        months_per_batch=_MONTHS_PER_LIKELIHOOD_BATCH,
    )
    tn = F.coalesce(F.get("forecast", horizon - 1), "latest")
    margin = F.when(
        F.isnotnull("fit"),
        NormalDist().inv_cdf((1 + confidence) / 2) * F.get("spread", horizon - 1),
    )
    interval_cols = [
        tn.alias("tn"),
        (tn - margin).alias("low"),
        (tn + margin).alias("high"),
    ]
    return fitted.select(
        *series.drop("history").columns,
        "n_obs",
        "status",
        "error",
        "fit.*",
        *interval_cols,
    )


def forecast_arima_with_fallback(
    series: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Fit a seasonal ARIMA, falling back to a non-seasonal one; ``model`` is ``seasonal`` or ``plain``."""
    seasonal = materialize(forecast_arima(series, True, horizon).where("status = 'ok'"))
    remaining_series = series.join(
        seasonal, series.drop("history").columns, "left_anti"
    )
    return union_with_label(
        "model",
        {
            "seasonal": seasonal,
            "plain": forecast_arima(remaining_series, False, horizon),
        },
    )


def _fit_with_naive_fallback(
    series: DataFrame, model: BatchModel, result_ddl: str, horizon: int
) -> DataFrame:
    """Fit a model to each calendar series.

    Series without a finite ``forecast`` are marked ``failed`` and fall back to the seasonal naive forecast.
    """
    latest_value = F.element_at(F.array_compact("history"), -1)
    seasonal_lags = (
        F.try_element_at("history", F.lit(step % SEASON - SEASON))
        for step in range(horizon)
    )
    naive_forecast = F.array(
        *(F.coalesce(value, latest_value) for value in seasonal_lags)
    )
    all_finite = F.forall("forecast", lambda value: is_finite(value))
    result_cols = {
        "status": F.when(all_finite, "ok").otherwise("failed"),
        "error": F.when(all_finite, None).otherwise(
            F.coalesce("error", F.lit(NOT_FINITE_ERROR))
        ),
        "forecast": F.when(all_finite, F.col("forecast")).otherwise(F.col("naive")),
    }
    return (
        fit_batches(series.withColumn("naive", naive_forecast), model, result_ddl)
        .withColumns(result_cols)
        .drop("naive")
    )


def forecast_smoothing(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Select an exponential smoothing model per calendar series; ``forecast`` has one value per step."""
    model = partial(auto_smoothing, horizon=horizon)
    result_ddl = "forecast array<double>, spread array<double>, errors string, trend string, season string"
    fitted = _fit_with_naive_fallback(series, model, result_ddl, horizon)
    return fitted.fillna("none", ["trend", "season"])


def theta_forecasts(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit the theta method to each calendar series; ``forecast`` has one value per step."""
    return _fit_with_naive_fallback(
        series,
        partial(dynamic_theta, horizon=horizon),
        "forecast array<double>",
        horizon,
    )


def forecast_calendar_models(
    series: DataFrame, model_names: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Fit the selected ``CALENDAR_MODELS`` in one pass using :func:`fit_together`."""
    models = dict(zip(CALENDAR_MODELS, (seasonal_naive, auto_smoothing, dynamic_theta)))
    return fit_together(
        series, {name: partial(models[name], horizon=horizon) for name in model_names}
    )


def explode_forecast_steps(forecasts: DataFrame) -> DataFrame:
    """Explode each ``forecast`` array into one row per ``step``, with its ``period`` and ``tn``."""
    # A non-outer explode makes Spark filter on array size first, which evaluates the forecast repeatedly.
    exploded = forecasts.select(
        "*", F.posexplode_outer("forecast").alias("step", "tn")
    ).drop("forecast")
    exploded = exploded.where(F.isnotnull("step"))
    return exploded.withColumn("step", F.col("step") + 1).withColumn(
        "period", F.add_months("cutoff", "step")
    )
