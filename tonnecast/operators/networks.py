"""Data-parallel training and inference for global neural networks.

Spark splits the series into windows and shuffles them. In each epoch, every task trains the current
weights on its partition, and Spark averages the results (federated averaging; McMahan et al., 2017).
Only the weights, fewer than two thousand parameters, are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, QUANTILE_LEVELS, SEASON, SEED
from tonnecast.functions.tonnes import array_mean
from tonnecast.models import networks
from tonnecast.operators.examples import (
    count_examples,
    build_latest_examples,
    build_training_examples,
    choose_training_partitions,
)
from tonnecast.operators.ranking import exact_medians
from tonnecast.session import cached, materialize, register_package_pickle_by_value

KINDS = tuple(networks.ENCODERS)
WINDOW = 2 * SEASON

_LEVELS = [level / 100 for level in QUANTILE_LEVELS]
_CHANNELS = 5
_MINIBATCH_SIZE = 256


@dataclass(frozen=True)
class Network:
    """A network's architecture (one of ``KINDS``), weights and number of training windows seen."""

    kind: str
    weights: networks.Weights
    n_windows: int = 0

    @classmethod
    def untrained(
        cls, kind: str, horizon: int = HORIZON, seed: int = SEED
    ) -> "Network":
        return cls(
            kind,
            networks.initialize_weights(
                kind, WINDOW, _CHANNELS, horizon, _LEVELS, seed
            ),
        )

    @classmethod
    def from_json(cls, data: dict) -> "Network":
        return cls(
            **data
            | {
                "weights": {
                    name: np.array(values) for name, values in data["weights"].items()
                }
            }
        )

    @property
    def horizon(self) -> int:
        return len(self.weights["offsets"])

    def to_json(self) -> dict:
        return vars(self) | {
            "weights": {name: values.tolist() for name, values in self.weights.items()}
        }


def _with_window_months(examples: DataFrame, horizon: int) -> DataFrame:
    """Add ``months``: the input window ending at the anchor plus the next ``horizon`` months, null where missing."""
    null_padding = "array_repeat(double(NULL), {})".format
    padded = f"concat({null_padding(WINDOW)}, history, {null_padding(horizon)})"
    months = F.expr(f"slice({padded}, known + 1, {WINDOW + horizon})").alias("months")
    return examples.select("product_id", "cutoff", "anchor", "unit", "level", months)


def build_latest_windows(series: DataFrame) -> DataFrame:
    """Build the latest input window of each calendar history."""
    return _with_window_months(build_latest_examples(series), horizon=0)


def build_training_windows(
    series: DataFrame, horizon: int = HORIZON, seed: int = SEED
) -> DataFrame:
    """Build all training windows and their targets from materialized calendar histories, shuffled by ``seed``."""
    shuffle_key = F.xxhash64(F.lit(seed), "product_id", "anchor")
    n_partitions = choose_training_partitions(count_examples(series, 1))
    windows = _with_window_months(build_training_examples(series, 1), horizon)
    return windows.repartition(n_partitions, shuffle_key).sortWithinPartitions(
        shuffle_key
    )


def _normalize_windows(batch: pa.RecordBatch) -> np.ndarray:
    months = (
        batch["months"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    return (
        months / batch["unit"].to_numpy()[:, None] - batch["level"].to_numpy()[:, None]
    )


def _build_inputs(batch: pa.RecordBatch) -> np.ndarray:
    """Build each month's input channels: arcsinh of the deviation, observed mask, seasonal sin/cos and a constant 1."""
    window = _normalize_windows(batch)[:, :WINDOW]
    anchors = (
        batch["anchor"]
        .to_numpy(zero_copy_only=False)
        .astype("datetime64[M]")
        .astype(int)
    )
    angle = (anchors[:, None] + np.arange(WINDOW)) * (2 * np.pi / SEASON)
    values = np.arcsinh(3 * np.nan_to_num(window))
    channels = [
        values,
        np.isfinite(window),
        np.sin(angle),
        np.cos(angle),
        np.ones_like(window),
    ]
    return np.stack(channels, axis=-1, dtype=np.float32)


def _train_epoch(windows: DataFrame, network: Network, rate: float) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sizes = []

        def iter_minibatches() -> Iterator[tuple]:
            for batch in batches:
                batch_sizes.append(len(batch))
                n_minibatches = math.ceil(len(batch) / _MINIBATCH_SIZE)
                inputs = _build_inputs(batch)
                targets = _normalize_windows(batch)[:, WINDOW:]
                yield from zip(
                    np.array_split(inputs, n_minibatches),
                    np.array_split(targets, n_minibatches),
                )

        weights = networks.run_adam(
            network.kind, network.weights, iter_minibatches(), _LEVELS, rate
        )
        if batch_sizes:
            values = [tensor.ravel().tolist() for tensor in weights.values()]
            yield pa.record_batch(
                {
                    "name": list(weights),
                    "n": [sum(batch_sizes)] * len(values),
                    "values": values,
                }
            )

    averaged = (
        windows.mapInArrow(
            train_partition, "name string, n bigint, values array<double>"
        )
        .select("name", "n", F.posexplode("values").alias("index", "value"))
        .groupBy("name", "index")
        .agg(F.expr("float(sum(n * value) / sum(n))"))
    )
    weights = {name: values.copy() for name, values in network.weights.items()}
    for name, index, value in averaged.collect():
        weights[name].flat[index] = value
    return replace(network, weights=weights)


def train(
    windows: DataFrame, network: Network, passes: int = 4, rate: float = 0.02
) -> Network:
    """Train a new or pretrained network on cached windows for ``passes`` epochs with learning rate decay."""
    register_package_pickle_by_value()
    for epoch in range(passes):
        network = _train_epoch(windows, network, rate * (1 - epoch / passes) ** 2)
    return replace(network, n_windows=network.n_windows + windows.count())


def fit_network(
    series: DataFrame, kind: str, horizon: int = HORIZON, seed: int = SEED
) -> Network:
    """Train a new network on the materialized calendar histories of a single cutoff."""
    with cached(build_training_windows(series, horizon, seed)) as windows:
        return train(windows, Network.untrained(kind, horizon, seed))


def _with_step_predictions(windows: DataFrame, network: Network) -> DataFrame:
    register_package_pickle_by_value()
    schema = windows.withColumn(
        "steps", F.lit(None).cast("array<array<double>>")
    ).schema

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step_quantiles = networks.quantiles(
                network.kind, network.weights, _build_inputs(batch)
            )
            yield batch.append_column("steps", pa.array(step_quantiles.tolist()))

    return windows.mapInArrow(predict_partition, schema)


def predict_means(series: DataFrame, network: Network) -> DataFrame:
    """Predict a ``forecast`` array with the mean of each step's quantiles, in tonnes."""
    means = F.transform(
        "steps",
        lambda deviations: (F.col("level") + array_mean(deviations)) * F.col("unit"),
    )
    return _with_step_predictions(build_latest_windows(series), network).withColumn(
        "forecast", means
    )


def predict(windows: DataFrame, network: Network) -> DataFrame:
    """Return one row per window and ``step``, with its ``period`` and predicted quantiles in ``deviations``."""
    return (
        _with_step_predictions(windows, network)
        .select("*", F.posexplode("steps").alias("step", "deviations"))
        .drop("steps")
        .withColumn("step", F.col("step") + 1)
        .withColumn("period", F.add_months("anchor", "step"))
    )


def fit_month_effects(train_predictions: DataFrame) -> DataFrame:
    """Compute the median residual on the training windows for each step and calendar month."""
    residual_sql = f"months[{WINDOW - 1} + step] / unit - level - deviations[{QUANTILE_LEVELS.index(50)}]"
    residuals = train_predictions.selectExpr(
        "step", "month(period) AS month", f"{residual_sql} AS miss"
    )
    return exact_medians(
        materialize(residuals), "miss", ["step", "month"]
    ).withColumnRenamed("median", "effect")


def apply_month_effects(predictions: DataFrame, effects: DataFrame) -> DataFrame:
    """Adjust predictions by the output of :func:`fit_month_effects`, which has only twelve rows per step."""
    with_month = predictions.withColumn("month", F.month("period"))
    adjusted = F.expr("transform(deviations, x -> x + coalesce(effect, 0))")
    return with_month.join(F.broadcast(effects), ["step", "month"], "left").withColumn(
        "deviations", adjusted
    )


def convert_to_tonnes(predictions: DataFrame) -> DataFrame:
    """Denormalize predictions into quantile columns (``q10`` etc.) and their mean ``tn``, per product and period."""
    quantiles = {
        f"q{q}": f"(level + deviations[{i}]) * unit"
        for i, q in enumerate(QUANTILE_LEVELS)
    }
    mean = f"({' + '.join(quantiles.values())}) / {len(quantiles)} AS tn"
    return predictions.selectExpr(
        "product_id", "period", mean, *[f"{v} AS {q}" for q, v in quantiles.items()]
    )
