"""Run ARIMA passes over a work list, checkpointing after each chunk.

A pass over many series can take hours, so it is split into chunks by a hash of the product ID. Each chunk is saved
on completion, so an interruption loses at most one chunk. Pending work is tracked per product, so the next run
can use different chunking or different targets.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import SEED
from tonnecast.operators.panel import filter_by_keys
from tonnecast.operators.per_series import SERIES_PER_TASK, forecast_arima
from tonnecast.session import materialize
from tonnecast.sources import files
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.progress import ForecastCheckpoint

BOTH_PASSES = ("seasonal", "plain")

# Limits the work lost to an interruption; each wave of tasks takes about a minute.
_TASK_WAVES_PER_CHUNK = 5


@dataclass(frozen=True)
class Run:
    """A named forecast run within an experiment, including every parameter that affects its results.

    ``chunks`` is the number of chunks per pass; 0 derives it from the series and core counts. ``on_fitted`` is
    called with the pass name and the 1-based chunk number after each chunk is fitted and before it is saved.
    """

    experiment: Experiment
    name: str
    origin: int
    horizon: int
    input_marks: list[str]
    sigma: float = 0.0
    seed: int = SEED
    chunks: int = 0
    exact: bool = False
    on_fitted: Callable[[str, int], None] = lambda model, chunk: None

    @property
    def checkpoint(self) -> ForecastCheckpoint:
        path = self.experiment.path(
            "checkpoints", f"{self.name}_{self.origin}_plus_{self.horizon}"
        )
        parameters = {
            "inputs": self.input_marks,
            "sigma": self.sigma,
            "seed": self.seed,
        }
        return ForecastCheckpoint(
            self.experiment.spark,
            path,
            parameters | ({"exact": True} if self.exact else {}),
        )


class _RunTracker:
    """Assigns the next run number in a directory and updates the run's report, so even a killed run has one."""

    def __init__(self, run: Run, work_df: DataFrame):
        experiment = self._experiment = run.experiment
        self.number = 1 + len(
            files.glob_paths(
                experiment.spark, experiment.path("reports"), f"{run.name}_run_*.json"
            )
        )
        self._name = f"{run.name}_run_{self.number}"
        self._fitted = 0
        self._reused, self.unresolved = work_df.selectExpr(
            "count(tn)", "count_if(pending)"
        ).first()
        self.add(0)

    def add(self, n_fitted: int) -> None:
        self._fitted, self.unresolved = (
            self._fitted + n_fitted,
            self.unresolved - n_fitted,
        )
        self._experiment.report(
            self._name,
            reused=self._reused,
            fitted=self._fitted,
            unresolved=self.unresolved,
        )


def _fit(run: Run, series_df: DataFrame, model: str, tracker: _RunTracker) -> DataFrame:
    fitted_df = forecast_arima(
        series_df, model == "seasonal", run.horizon, exact=run.exact
    )
    lineage_exprs = [
        f"nvl2(tn, '{model}', NULL) AS model",
        f"nvl2(tn, {tracker.number}, NULL) AS run",
    ]
    return fitted_df.selectExpr("product_id", "status", "tn", "error", *lineage_exprs)


def _fit_in_chunks(
    run: Run, pending_df: DataFrame, model: str, n_chunks: int, tracker: _RunTracker
) -> DataFrame:
    # Sort by chunk so that reading one chunk can skip the other chunks' data pages.
    chunked_df = pending_df.withColumn(
        "chunk", F.pmod(F.xxhash64("product_id"), F.lit(n_chunks)) + 1
    )
    chunked_df = materialize(chunked_df.sortWithinPartitions("chunk"))
    fitted_chunks = []
    for chunk in range(1, n_chunks + 1):
        fitted_df = materialize(
            _fit(
                run,
                chunked_df.filter(F.col("chunk") == chunk).drop("chunk"),
                model,
                tracker,
            )
        )
        run.on_fitted(model, chunk)
        run.checkpoint.add_chunk(fitted_df)
        tracker.add(fitted_df.filter("tn IS NOT NULL").count())
        fitted_chunks.append(fitted_df)
    return reduce(DataFrame.union, fitted_chunks)


def run_passes(
    run: Run,
    series_df: DataFrame,
    work_df: DataFrame,
    passes: Sequence[str] = BOTH_PASSES,
) -> DataFrame:
    """Run each pass on the series still pending and return the last checkpointed work list.

    A series that fails keeps its error message in the checkpoint and stays pending.
    """
    tracker = _RunTracker(run, work_df)
    series_per_chunk = (
        _TASK_WAVES_PER_CHUNK
        * SERIES_PER_TASK
        * series_df.sparkSession.sparkContext.defaultParallelism
    )
    for model in passes:
        n_chunks = run.chunks or math.ceil(tracker.unresolved / series_per_chunk)
        if n_chunks > 1 and model == passes[0]:
            work_df = run.checkpoint.save(work_df)
        pending_df = filter_by_keys(series_df, work_df.filter("pending"))
        if n_chunks > 1:
            fitted_df = _fit_in_chunks(run, pending_df, model, n_chunks, tracker)
        else:
            fitted_df = _fit(run, pending_df, model, tracker)
        merged_df = work_df.join(
            fitted_df.select("product_id", F.struct("*").alias("new")),
            "product_id",
            "left",
        )
        update_exprs = [
            f"nvl2(new, new.{name}, {name}) AS {name}"
            for name in ("tn", "model", "error", "run")
        ]
        metrics = {
            "fitted": F.count_if(F.col("status") == "ok"),
            "failed": F.count_if(F.col("status") == "failed"),
            "unresolved": F.count_if(F.isnull("tn")),
        }
        report_name = f"{run.name}_{model}_pass"
        merged_df = merged_df.selectExpr("product_id", "new.status", *update_exprs)
        with run.experiment.measuring(report_name, merged_df, **metrics) as observed_df:
            work_df = run.checkpoint.save(observed_df)
        tracker.add(
            tracker.unresolved - run.experiment.read_report(report_name)["unresolved"]
        )
    return work_df
