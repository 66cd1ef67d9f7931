"""Storage for an experiment's tables, forecast files and reports."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tonnecast.session import new_shared_path, run_concurrently
from tonnecast.sources import files
from tonnecast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Experiment:
    """The output artifacts of one job. ``folder`` defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_shared_path(spark, "experiment")

    def path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), partition_by)

    def replace_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently and return the stored DataFrames by name."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that is renamed to ``name`` only if the block succeeds.

        Any existing output is archived in ``replaced`` with a sequence number, so reruns never lose a result.
        """
        with files.passing_folder(self.spark, self.folder) as staging_path:
            yield staging_path
            if files.exists(self.spark, self.path(name)):
                version = 1 + max(
                    (int(backup[-6:]) for backup in self._replaced(name)), default=0
                )
                files.rename(
                    self.spark,
                    self.path(name),
                    self.path("replaced", f"{name}-{version:06d}"),
                )
            files.rename(self.spark, staging_path, self.path(name))

    def _replaced(self, name: str) -> list[str]:
        return files.glob_paths(
            self.spark, self.path("replaced"), f"{name}-{'[0-9]' * 6}"
        )

    def current(self, name: str) -> str:
        """Return the path of ``name``, or of its latest backup if a run stopped between archiving and publishing."""
        backups = (
            [] if files.exists(self.spark, self.path(name)) else self._replaced(name)
        )
        return self.path("replaced", backups[-1]) if backups else self.path(name)

    def write_forecast(self, forecast: DataFrame, name: str) -> DataFrame:
        """Write ``product_id,tn`` to ``<name>.csv``, replacing any previous output, and read it back.

        The output is a directory of part files, each with a header, so that tasks can write in parallel.
        """
        with self.replacing(f"{name}.csv") as staging_path:
            forecast.select("product_id", "tn").write.csv(staging_path, header=True)
        return self.read_forecast(name)

    def read_forecast(self, name: str) -> DataFrame:
        reader = self.spark.read.schema("product_id bigint, tn double")
        return reader.csv(self.current(f"{name}.csv"), header=True, mode="FAILFAST")

    def publish(self, forecast: DataFrame, name: str) -> DataFrame:
        """Save a forecast with all its columns as a table, and write its CSV file."""
        stored_df = self.table(name).replace(forecast)
        self.write_forecast(stored_df, name)
        return stored_df

    def keep_fits(self, name: str, fits_df: DataFrame) -> DataFrame:
        """Save per-series fit results, and report the failure count and the most common ``error`` values."""
        stored_df = self.table(f"{name}_fits").replace(fits_df)
        self.report_failures(
            f"{name}_failures", stored_df.filter("error IS NOT NULL").select("error")
        )
        return stored_df

    def report_failures(self, name: str, failures: DataFrame, top_n: int = 20) -> None:
        """Report the failure count and the ``top_n`` most common failures, given one row per failure."""
        counts = failures.groupBy(*failures.columns).count()
        top_rows = counts.orderBy(counts["count"].desc(), *failures.columns).take(top_n)
        self.report(
            name,
            failed=failures.count() if top_rows else 0,
            commonest=[row.asDict() for row in top_rows],
        )

    def report(self, name: str, **metrics) -> None:
        """Log metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path("reports", f"{name}.json"), metrics)

    def read_report(self, name: str) -> dict:
        return files.read_json(self.spark, self.path("reports", f"{name}.json"))

    @contextmanager
    def measuring(
        self, name: str, df: DataFrame, **metrics: Column
    ) -> Iterator[DataFrame]:
        """Observe and report aggregate metrics of ``df`` without an extra pass over the data.

        The metrics are collected while the block writes output derived from the yielded DataFrame.
        Retried tasks may be double-counted, so use the metrics only for reporting, never for results.
        """
        aggregates = [metric.alias(label) for label, metric in metrics.items()]
        observation = Observation()
        yield df.observe(observation, *aggregates)
        self.report(
            name,
            **(
                _get_observed_metrics(observation)
                or df.agg(*aggregates).first().asDict()
            ),
        )


def _get_observed_metrics(
    observation: Observation, timeout_seconds: float = 60
) -> dict:
    """Return an observation's metrics, or an empty dict if Spark dropped them.

    Spark drops them when it prunes an empty part of the plan, and silently when its event queue is full.
    """
    metrics = {}

    def fetch_metrics() -> None:
        with suppress(Py4JError):
            metrics.update(observation.get)

    thread = Thread(target=fetch_metrics, daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    return metrics
