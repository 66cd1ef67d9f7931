"""Expose a per-series Python model as a SQL table function (UDTF).

    SELECT * FROM my_model(TABLE(series) PARTITION BY product_id ORDER BY period, horizon => 2)

Spark passes each partition's rows to the function in the specified order. The optional ``keys`` argument is a
comma-separated list of series key columns (default ``'product_id'``), and the optional ``value`` argument names
the column to forecast (default ``'tn'``).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, UserDefinedTableFunction

from tonnecast.defaults import HORIZON
from tonnecast.session import register_package_pickle_by_value

# Takes a series' ordered values and a horizon, and returns one forecast per step.
SeriesModel = Callable[[np.ndarray, int], Sequence[float]]

_DEFAULTS = {"horizon": HORIZON, "keys": "product_id", "value": "tn"}


@dataclass
class _CallArguments(AnalyzeResult):
    """The arguments of one UDTF call, with columns resolved to indices in the input table."""

    horizon: int = HORIZON
    key_places: Sequence[int] = ()
    value_place: int = 0


def _forecast_series(
    model: SeriesModel, values: list, horizon: int
) -> tuple[str, list, str | None]:
    """Forecast one series and return ``(status, forecasts, error)``. Nulls are passed to the model as NaN."""
    try:
        forecasts = np.asarray(
            model(np.array(values, dtype=float), horizon), dtype=float
        )
        if forecasts.shape != (horizon,):
            raise ValueError(
                f"expected {horizon} steps, got an array of shape {forecasts.shape}"
            )
        return "ok", forecasts.tolist(), None
    except Exception as error:
        return "failed", [None] * horizon, f"{type(error).__name__}: {error}"


def create_model_udtf(model: SeriesModel) -> UserDefinedTableFunction:
    """Create a UDTF that emits the keys, ``n_obs``, ``status``, ``tn`` and ``error`` for each series and ``step``.

    If the model raises, that series gets status ``failed`` and a null ``tn`` at every step. Others are unaffected.
    """
    register_package_pickle_by_value()
    result_schema = StructType.fromDDL(
        "step int, n_obs int, status string, tn double, error string"
    )

    class PerSeries:
        @staticmethod
        def analyze(
            table: AnalyzeArgument, **kwargs: AnalyzeArgument
        ) -> _CallArguments:
            options = {name: argument.value for name, argument in kwargs.items()}
            if (
                not table.isTable
                or not options.keys() <= _DEFAULTS.keys()
                or None in options.values()
            ):
                raise ValueError(
                    f"a model takes a TABLE and the constants {', '.join(_DEFAULTS)}"
                )
            horizon, keys, value = (_DEFAULTS | options).values()
            if not isinstance(horizon, int) or horizon < 1:
                raise ValueError(
                    f"the horizon must be a positive number of steps, got {horizon!r}"
                )
            columns = [name.lower() for name in table.dataType.names]
            required_columns = [
                name.strip().lower() for name in (*keys.split(","), value)
            ]
            if missing := set(required_columns) - set(columns):
                raise ValueError(f"the table lacks the columns {sorted(missing)}")
            *key_indices, value_index = map(columns.index, required_columns)
            schema = StructType(
                [*(table.dataType[index] for index in key_indices), *result_schema]
            )
            return _CallArguments(
                schema, horizon=horizon, key_places=key_indices, value_place=value_index
            )

        def __init__(self, call_args: _CallArguments):
            self._call = call_args
            self._key = None
            self._values = []

        def eval(self, table: Row, **kwargs) -> None:
            key = [table[index] for index in self._call.key_places]
            if self._values and key != self._key:
                raise ValueError("two series came together; PARTITION BY the keys")
            self._key = key
            self._values.append(table[self._call.value_place])

        def terminate(self) -> Iterator[tuple]:
            if self._values:
                status, forecasts, error = _forecast_series(
                    model, self._values, self._call.horizon
                )
                for step, tn in enumerate(forecasts, 1):
                    yield *self._key, step, len(self._values), status, tn, error

    return F.udtf(PerSeries)
