"""Shared views of the input tables, used by most jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import ORIGIN
from tonnecast.functions.periods import month_start_date
from tonnecast.operators.panel import (
    collect_calendar_histories,
    filter_period_range,
    flag_members,
    aggregate_monthly,
    filter_by_keys,
)
from tonnecast.session import materialize
from tonnecast.sources import files
from tonnecast.sources.catalog import get_table_location
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import read_table, table_fingerprint


@dataclass(frozen=True)
class WithPanel:
    """A data directory and the name of a pre-aggregated panel table to read instead of its raw sales.

    Any job accepts this as ``data_dir``. Only jobs that need customer- or row-level sales still read ``sell_in``.
    """

    folder: str
    panel: str

    def __str__(self) -> str:
        return str(self.folder)


def sales(
    spark: SparkSession,
    data_dir: str,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Return sales rows with a valid month between ``first`` and ``last``, inclusive."""
    return filter_period_range(read_table(spark, data_dir, "sell_in"), first, last)


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products to forecast."""
    return read_table(spark, data_dir, "forecast_targets").distinct()


def product_panel(
    spark: SparkSession,
    data_dir: str,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Return monthly tonnes for every product."""
    if not isinstance(data_dir, WithPanel):
        return aggregate_monthly(sales(spark, data_dir, first, last)).drop("n_rows")
    panel = spark.table(data_dir.panel).select("product_id", "period", "tn")
    if first is not None:
        panel = panel.filter(F.col("period") >= month_start_date(first))
    return (
        panel
        if last is None
        else panel.filter(F.col("period") <= month_start_date(last))
    )


def target_panel(
    spark: SparkSession,
    data_dir: str,
    first: int | None = None,
    last: int | None = ORIGIN,
) -> DataFrame:
    """Return monthly tonnes for the target products.

    The target list grows with the business, so it is joined after aggregation, where the join key is not
    skewed. If the list is small enough to broadcast, Spark pushes the join below the aggregation.
    """
    return filter_by_keys(
        product_panel(spark, data_dir, first, last), targets(spark, data_dir)
    )


def target_calendars(spark: SparkSession, data_dir: str, origin: int) -> DataFrame:
    """Materialize and return the calendar history of each target series through ``origin``."""
    return materialize(
        collect_calendar_histories(target_panel(spark, data_dir, last=origin), [origin])
    )


@contextmanager
def audited(
    experiment: Experiment, panel: DataFrame, wanted: DataFrame
) -> Iterator[DataFrame]:
    """Filter a panel to the products in ``wanted`` and report row counts before and after."""
    flagged_df = flag_members(panel, wanted, "wanted")
    metrics = {"before": F.count("*"), "after": F.count_if("wanted")}
    with experiment.measuring("series_rows", flagged_df, **metrics) as observed_df:
        yield observed_df.filter("wanted").drop("wanted")


def audited_target_panel(experiment: Experiment, data_dir: str, origin: int):
    """Return an :func:`audited` context manager for the target products' series through ``origin``."""
    spark = experiment.spark
    return audited(
        experiment,
        product_panel(spark, data_dir, last=origin),
        targets(spark, data_dir),
    )


def variant_name(name: str, sigma: float) -> str:
    """Append any nonzero noise level to ``name`` so results from perturbed series are stored separately."""
    return f"{name}_noisy_{sigma:g}" if sigma else name


def input_fingerprints(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return the current fingerprints of the named input tables, used to detect stale results."""

    def get_fingerprint(name: str) -> str:
        if name == "sell_in" and isinstance(data_dir, WithPanel):
            return files.fingerprint(spark, get_table_location(spark, data_dir.panel))
        return table_fingerprint(spark, data_dir, name)

    return [get_fingerprint(name) for name in names]
