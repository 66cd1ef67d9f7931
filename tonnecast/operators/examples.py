"""Examples for the models that all series share: a calendar history as seen from one of its months.

An example has the whole ``history``, of which only the first ``known`` months, through ``anchor``,
may be read as inputs. Its ``unit`` is the mean absolute value of the last twelve known values, and
its ``level`` is the mean of the last six in that unit. Put this way, large and small products can
teach one model. Means come from running sums, so that an input costs only a look-up or two.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import SEASON

_LEVEL_MONTHS = 6
_MIN_SCALE = 1e-9
_MAX_LOOKBACK = 2 * SEASON
EXAMPLES_PER_PARTITION = 50_000


def deviation(offset: int) -> str:
    """SQL for the value ``offset`` months from the anchor, in units above the level; null if absent."""
    return f"(get(history, known + {offset - 1}) / unit - level)"


def recent_mean(count: int, running: str = "totals") -> str:
    """SQL for the mean of the last ``count`` known values, or of all if there are fewer."""
    return f"(get({running}, n_sold) - get({running}, greatest(n_sold - {count}, 0))) / least(n_sold, {count})"


def _with_running_sums(series: DataFrame) -> DataFrame:
    """Add the sums of a history's first 0, 1, 2, ... values, and those of their absolute values."""
    running = "aggregate(array_compact(history), array(0D), (s, x) -> array_append(s, element_at(s, -1) + {}))"
    return series.withColumns(
        {
            "totals": F.expr(running.format("x")),
            "sizes": F.expr(running.format("abs(x)")),
        }
    )


def _with_scale_and_level(rows: DataFrame) -> DataFrame:
    unit = F.expr(f"greatest({recent_mean(SEASON, 'sizes')}, {_MIN_SCALE})")
    return rows.withColumn("unit", unit).withColumn(
        "level", F.expr(f"{recent_mean(_LEVEL_MONTHS)} / unit")
    )


def _anchor_at_end(summed: DataFrame, extended_by: int) -> DataFrame:
    whole = summed.selectExpr(
        "*",
        "size(history) AS known",
        "size(totals) - 1 AS n_sold",
        f"add_months(cutoff, {extended_by}) AS anchor",
    )
    return _with_scale_and_level(whole)


def build_latest_examples(series: DataFrame, extended_by: int = 0) -> DataFrame:
    """Each history as seen from its end, which lies ``extended_by`` months after the cut-off."""
    return _anchor_at_end(_with_running_sums(series), extended_by)


def build_path_examples(series: DataFrame, months: Sequence[str]) -> DataFrame:
    """Each history as seen from the end of every ``path`` that continues it. The paths share its running sums.

    ``months`` names an array column for each further month, with a value for each path.
    """
    rows = _with_running_sums(series).selectExpr(
        "*", f"explode(sequence(0, size({months[0]}) - 1)) AS path"
    )
    for month in months:
        value = F.get(month, F.col("path"))
        sums = {
            "totals": F.element_at("totals", -1) + value,
            "sizes": F.element_at("sizes", -1) + F.abs(value),
        }
        rows = rows.withColumns(
            {
                name: F.array_append(name, last)
                for name, last in {"history": value, **sums}.items()
            }
        )
    return _anchor_at_end(rows, len(months))


def build_training_examples(series: DataFrame, step: int) -> DataFrame:
    """Each history as seen from ``step`` months before each of its values."""
    places = (
        "array_compact(transform(history, (value, place) -> nvl2(value, place, NULL)))"
    )
    targets = _with_running_sums(series).selectExpr(
        "*", f"posexplode({places}) AS (sold_before, place)"
    )
    unseen = "".join(
        f" - int(get(history, place - {back}) IS NOT NULL)" for back in range(1, step)
    )
    return _with_scale_and_level(
        targets.filter(f"place >= {step}").selectExpr(
            "*",
            f"place - {step - 1} AS known",
            f"sold_before{unseen} AS n_sold",
            f"add_months(cutoff, place - {step - 1} - size(history)) AS anchor",
        )
    )


class BatchExamples:
    """Examples of a batch of histories (see :mod:`tonnecast.models`), as arrays with the digits of their rows.

    They are the :func:`training_examples` of a ``step``, or without one the :func:`latest_examples`. A task can make
    them from its histories, so that no example has to be a row. NaN stands for null.
    """

    def __init__(self, batch: np.ndarray, step: int | None = None):
        present = ~np.isnan(batch)
        self._width = batch.shape[1]
        known = np.logical_or.accumulate(present).cumsum(axis=0)
        ends = np.arange(batch.size - self._width, batch.size)
        self._anchors = (
            np.flatnonzero(present[step:] & (known[:-step] > 0)) if step else ends
        )
        months, self.series = np.divmod(self._anchors, self._width)
        self.known = known.take(self._anchors)
        self.before_end = len(batch) - 1 - months
        self._padded = np.pad(
            batch, ((_MAX_LOOKBACK, 0), (0, 0)), constant_values=np.nan
        ).ravel()
        self._n_sold = present.cumsum(axis=0).take(self._anchors)
        sold = np.pad(
            np.take_along_axis(
                batch, np.argsort(~present, axis=0, stable=True), axis=0
            ),
            ((1, 0), (0, 0)),
        )
        self._running = {
            "totals": sold.cumsum(axis=0),
            "sizes": np.abs(sold).cumsum(axis=0),
        }
        self.unit = np.maximum(self.recent_mean(SEASON, "sizes"), _MIN_SCALE)
        self.level = self.recent_mean(_LEVEL_MONTHS) / self.unit

    def deviation(self, offset: int) -> np.ndarray:
        """As :func:`deviation`, from two years before the anchor through the month to forecast."""
        return (
            self._padded[(_MAX_LOOKBACK + offset) * self._width :].take(self._anchors)
            / self.unit
            - self.level
        )

    def recent_mean(self, count: int, running: str = "totals") -> np.ndarray:
        last = self._n_sold * self._width + self.series
        n = np.minimum(self._n_sold, count)
        return (
            self._running[running].take(last)
            - self._running[running].take(last - n * self._width)
        ) / n


def count_examples(series: DataFrame, step: int) -> int:
    later = F.array_compact(F.slice("history", step + 1, F.size("history")))
    return series.agg(F.sum(F.size(later))).first()[0] or 0


def choose_training_partitions(examples: int) -> int:
    """One partition for every ``EXAMPLES_PER_PARTITION`` examples, at any size.

    Training samples or averages by partition, so a seeded fit is repeatable only if the layout
    depends on the data alone and not on the cluster.
    """
    return max(math.ceil(examples / EXAMPLES_PER_PARTITION), 1)
