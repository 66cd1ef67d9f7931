"""Rolling-window validation and ensembling of candidate forecasting models."""

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import (
    HORIZON,
    ORIGIN,
    QUANTILE_LEVELS,
    SEED,
    VALIDATION_WINDOWS,
)
from tonnecast.functions.periods import month_start_date, validation_cutoffs
from tonnecast.functions.tonnes import array_mean, finite_or_null
from tonnecast.operators import networks, quantiles, trees
from tonnecast.operators.ensemble import METRICS, Blend, best_blend, identity_column_map
from tonnecast.operators.naive import compute_naive_forecasts
from tonnecast.operators.panel import explode_cutoffs, collect_calendar_histories
from tonnecast.operators.per_series import NOT_FINITE_ERROR, forecast_calendar_models
from tonnecast.operators.ranking import exact_medians
from tonnecast.operators.scoring import rmse
from tonnecast.operators.selection import MEASURES, forward_selection
from tonnecast.session import materialize, run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

# Seasonal naive needs no fitting. It is always included and is the fallback when another candidate fails.
FALLBACK = "seasonal_naive"
CANDIDATES = (FALLBACK, "smoothing", "theta", "direct_trees", "recursive_trees")
KNOWN_CANDIDATES = (*CANDIDATES, *networks.KINDS)

# Per-series models are fitted in a single pass. Global model families run concurrently with that pass,
# while the candidates within a family run sequentially.
_PER_SERIES_MODELS = ("smoothing", "theta")
_GLOBAL_MODEL_FAMILIES = (("direct_trees", "recursive_trees"), networks.KINDS)

# Takes a global model's name, cutoff and training function, and returns the model. Lets a job
# save the trained model, or load a saved one instead of training.
ModelCache = Callable[[str, int, Callable[[], Any]], Any]


def train_anew(name: str, cutoff: int, train: Callable[[], Any]):
    return train()


@dataclass(frozen=True)
class AutoSettings:
    """Configuration for the forecast period, candidate models and validation."""

    origin: int = ORIGIN
    horizon: int = HORIZON
    windows: int = VALIDATION_WINDOWS
    metric: str = "rmse"
    candidates: Sequence[str] = CANDIDATES
    # No candidate starts after this many seconds.
    time_limit: float = math.inf
    seed: int = SEED
    tree_settings: trees.TreeSettings = trees.TreeSettings()

    def __post_init__(self):
        if self.metric not in (supported_metrics := sorted({*METRICS, *MEASURES})):
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {supported_metrics}"
            )
        if not set(self.candidates) <= set(KNOWN_CANDIDATES):
            raise ValueError(
                f"unknown candidates in {self.candidates}; choose from {KNOWN_CANDIDATES}"
            )


class GlobalCandidates:
    """Models trained across all series. Each returns a ``forecast`` array per materialized history and cutoff."""

    def __init__(
        self,
        series: DataFrame,
        cutoffs: Sequence[int],
        settings: AutoSettings,
        keep: ModelCache = train_anew,
    ):
        self._series = series
        self._cutoffs = cutoffs
        self._settings = settings
        self._keep = keep
        self._fitted_trees = {}

    def forecasts(self, name: str) -> DataFrame:
        tasks = [
            partial(self._shared_forecasts, name, cutoff) for cutoff in self._cutoffs
        ]
        forecasts = reduce(
            DataFrame.unionByName, run_concurrently(self._series.sparkSession, tasks)
        )
        return forecasts.withColumn("error", F.lit(None).cast("string"))

    def _shared_forecasts(self, name: str, cutoff: int) -> DataFrame:
        """Fit a global model on the months up to and including ``cutoff``, and return its forecasts."""
        horizon = self._settings.horizon
        series = self._series.filter(F.col("cutoff") == month_start_date(cutoff))
        if name == "direct_trees":
            tasks = [
                partial(self._trees, series, cutoff, step, horizon)
                for step in range(1, horizon + 1)
            ]
            return trees.direct_forecasts(
                series, run_concurrently(series.sparkSession, tasks)
            )
        if name == "recursive_trees":
            return trees.recursive_forecasts(
                series, self._trees(series, cutoff, 1), horizon
            )
        train = partial(
            networks.fit_network, series, name, horizon, self._settings.seed
        )
        return networks.predict_means(series, self._keep(name, cutoff, train))

    def _trees(
        self, series: DataFrame, cutoff: int, step: int, concurrent_steps: int = 1
    ) -> trees.TreeModel:
        """Fit and memoize a tree model, so the direct and recursive candidates share the step 1 model."""
        if (cutoff, step) not in self._fitted_trees:
            n_fits = len(self._cutoffs) * concurrent_steps
            train = partial(
                trees.fit_trees,
                series,
                step,
                self._settings.seed,
                self._settings.tree_settings,
                n_fits,
            )
            self._fitted_trees[cutoff, step] = self._keep(
                f"trees_step_{step}", cutoff, train
            )
        return self._fitted_trees[cutoff, step]


@dataclass(frozen=True)
class Ensemble:
    """Materialized forecasts (one row per product, cutoff and step; one column per candidate) and their blend."""

    forecasts: DataFrame
    blend: Blend

    def cases(self) -> DataFrame:
        """Return the validation rows that have an ``actual``, with the blended forecast as ``ensemble``."""
        return self.forecasts.filter(F.isnotnull("actual")).withColumn(
            "ensemble", self.blend.applied_to()
        )

    def from_origin(self, origin: int) -> DataFrame:
        """Return the forecasts made at ``origin``, with the blended forecast as ``mean_tn``."""
        origin_forecasts = self.forecasts.filter(
            F.col("cutoff") == month_start_date(origin)
        )
        return origin_forecasts.withColumn("mean_tn", self.blend.applied_to())

    def with_quantiles(self, origin: int) -> DataFrame:
        """Return the origin forecasts with quantiles from the blend's validation errors, defaulting to the mean."""
        errors = quantiles.compute_scaled_errors(self.cases(), "ensemble")
        quantile_forecasts = quantiles.with_quantiles(self.from_origin(origin), errors)
        return quantile_forecasts.withColumns(
            {f"q{q}": F.coalesce(f"q{q}", "mean_tn") for q in QUANTILE_LEVELS}
        )

    def leaderboard(self) -> DataFrame:
        """Return the RMSE and median relative error of each candidate and the ensemble, with the blend weights."""
        weights = [*self.blend.weights.items(), ("ensemble", None)]
        errors = self.cases().unpivot(
            "actual", [model for model, _ in weights], "model", "tn"
        )
        errors = errors.selectExpr(
            "model",
            "tn - actual AS error",
            "IF(actual > 0, abs(tn - actual) / actual, NULL) AS relative",
        )
        model_metrics = errors.groupBy("model").agg(
            F.count("*").alias("n_cases"), rmse(F.col("error")).alias("rmse")
        )
        return (
            create_local_dataframe(
                self.forecasts.sparkSession, weights, "model string, weight double"
            )
            .join(model_metrics, "model", "left")
            .join(exact_medians(errors, "relative", ["model"]), "model", "left")
            .selectExpr(
                "model",
                "coalesce(n_cases, 0) AS n_cases",
                "rmse",
                "median AS median_error",
                "weight",
            )
        )


def _with_mean_abs_change(series: DataFrame) -> DataFrame:
    """Add the mean absolute difference between consecutive non-null history values (null if there is only one)."""
    # Spark re-evaluates an array expression at every use, so put intermediate arrays in their own columns.
    compacted = series.withColumn("sold", F.array_compact("history"))
    previous, current = (F.slice("sold", start, F.size("sold") - 1) for start in (1, 2))
    changes = compacted.withColumn(
        "changes", F.zip_with(previous, current, lambda prev, curr: F.abs(curr - prev))
    )
    return changes.withColumn("usual_change", array_mean("changes")).drop(
        "sold", "changes"
    )


def _collect_previous_result(name: str) -> Column:
    """Aggregate a series' :func:`forecast_candidates` rows back into a candidate's ``forecast`` and ``error``."""
    forecast = F.sort_array(F.collect_list(F.struct("step", name)))[name]
    error = F.max(F.try_element_at(F.map_from_entries("fallbacks"), F.lit(name)))
    return F.struct(forecast.alias("forecast"), error.alias("error")).alias(name)


def forecast_candidates(
    panel: DataFrame,
    settings: AutoSettings,
    from_origin: bool = True,
    keep: ModelCache = train_anew,
    fitted: DataFrame | None = None,
) -> DataFrame:
    """Forecast a materialized panel with each candidate at every validation cutoff and, optionally, the origin.

    Returns one row per product, ``cutoff`` and ``step``, with the ``period``, the series' ``scale`` and
    ``usual_change``, the ``actual`` if known, and one column per candidate that started within the time limit.
    Failed forecasts fall back to the seasonal naive value, with the reason recorded in ``fallbacks``.

    ``fitted`` is a materialized previous result that covers the same series and cutoffs. Any per-series model
    forecasts it contains are reused instead of refitted.
    """
    deadline = time.monotonic() + settings.time_limit
    cutoffs = validation_cutoffs(settings.origin, settings.horizon, settings.windows)
    if from_origin:
        cutoffs.append(settings.origin)
    panel = panel.filter(F.col("period") <= month_start_date(settings.origin))
    series = materialize(collect_calendar_histories(panel, cutoffs))
    candidates = GlobalCandidates(series, cutoffs, settings, keep)

    # Repartition by product before exploding the cutoffs, so each row is shuffled only once.
    exploded = explode_cutoffs(panel.repartition("product_id"), cutoffs)
    baseline = compute_naive_forecasts(
        exploded, range(1, settings.horizon + 1)
    ).selectExpr(
        "product_id",
        "cutoff",
        "step",
        "period",
        "coalesce(scale, abs(tn_seasonal)) AS scale",
        "actual",
        f"tn_seasonal AS {FALLBACK}",
    )
    keys = ["product_id", "cutoff"]
    results = [_with_mean_abs_change(series).select(*keys, "usual_change")]

    def should_run(name: str) -> bool:
        requested = name in settings.candidates
        within_deadline = time.monotonic() < deadline
        if requested and not within_deadline:
            log.warning("out of time: leaving out the candidate %s", name)
        return requested and within_deadline

    def run_per_series() -> None:
        selected = list(filter(should_run, _PER_SERIES_MODELS))
        if cached := [
            name for name in selected if fitted is not None and name in fitted.columns
        ]:
            results.append(
                fitted.groupBy(*keys).agg(*map(_collect_previous_result, cached))
            )
        if pending := [name for name in selected if name not in cached]:
            results.append(
                materialize(
                    forecast_calendar_models(series, pending, settings.horizon).select(
                        *keys, *pending
                    )
                )
            )

    def run_global(family: Sequence[str]) -> None:
        for name in filter(should_run, family):
            result_struct = F.struct("forecast", "error").alias(name)
            results.append(
                materialize(candidates.forecasts(name).select(*keys, result_struct))
            )

    run_concurrently(
        panel.sparkSession,
        [
            run_per_series,
            *(partial(run_global, family) for family in _GLOBAL_MODEL_FAMILIES),
        ],
    )
    joined = reduce(
        lambda acc, df: acc.join(df.hint("merge"), keys, "left"), results, baseline
    )
    names = [
        name for name in KNOWN_CANDIDATES if name in joined.columns and name != FALLBACK
    ]

    forecast_cols, failures = {}, []
    for name in names:
        forecast = finite_or_null(F.get(f"{name}.forecast", F.col("step") - 1))
        error = F.coalesce(f"{name}.error", F.when(forecast.isNull(), NOT_FINITE_ERROR))
        forecast_cols[name] = F.coalesce(forecast, FALLBACK)
        failures.append(
            F.when(
                error.isNotNull(),
                F.struct(F.lit(name).alias("model"), error.alias("error")),
            )
        )
    fallbacks = F.array_compact(
        F.array(*failures).cast("array<struct<model: string, error: string>>")
    )
    return joined.select(*baseline.columns, "usual_change", *names).withColumns(
        forecast_cols | {"fallbacks": fallbacks}
    )


def build_ensemble(forecasts: DataFrame, metric: str) -> Ensemble:
    """Weight the candidates in a materialized :func:`forecast_candidates` result by validation error.

    Uses forward selection for metrics whose optimal weights cannot be solved for directly.
    """
    names = [name for name in KNOWN_CANDIDATES if name in forecasts.columns]
    validation_rows = forecasts.filter(F.isnotnull("actual"))
    if metric in METRICS:
        return Ensemble(
            forecasts, best_blend(validation_rows, identity_column_map(names), metric)
        )
    selected = forward_selection(
        validation_rows, identity_column_map(names), MEASURES[metric]
    ).blend
    return Ensemble(forecasts, selected or Blend(dict.fromkeys(names, 1 / len(names))))
