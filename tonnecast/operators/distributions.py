"""Probabilistic forecasting: candidate distributions, weighted quantile loss and ensembling.

Rows are keyed by ``model``, series, ``cutoff`` and ``step``. Each holds ``mean_tn``, a ``quantiles`` array at the
requested percentile levels, and the ``actual`` if known.
"""

from collections.abc import Sequence
from functools import partial, reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import QUANTILE_LEVELS
from tonnecast.functions.periods import month_start_date, validation_cutoffs
from tonnecast.functions.tonnes import is_finite
from tonnecast.operators.automatic import CANDIDATES, FALLBACK, AutoSettings
from tonnecast.operators.ensemble import fit_quantile_weights
from tonnecast.operators.panel import collect_calendar_histories
from tonnecast.operators.per_series import (
    CALENDAR_MODELS,
    NOT_FINITE_ERROR,
    forecast_calendar_models,
)
from tonnecast.operators.tree_quantiles import (
    BandedTrees,
    direct_quantiles,
    recursive_quantiles,
)
from tonnecast.operators.trees import fit_trees
from tonnecast.session import materialize, run_concurrently

FORECAST_KEY = ("cutoff", "product_id", "step")


def _build_result_struct(mean: Column, quantiles: Column, error: Column) -> Column:
    return F.struct(
        mean.alias("mean_tn"),
        quantiles.alias("quantiles"),
        error.cast("string").alias("error"),
    )


def _forecast_per_series(
    series: DataFrame, names: Sequence[str], horizon: int, levels: Sequence[int]
) -> list[DataFrame]:
    """Forecast with the per-series models, assuming Gaussian errors with each fit's standard deviation."""
    fitted = materialize(forecast_calendar_models(series, names, horizon))

    def build_gaussian_result(name: str) -> Column:
        mean, stddev = (
            F.get(f"{name}.{field}", F.col("step") - 1)
            for field in ("forecast", "spread")
        )
        quantiles = F.array(
            *(mean + NormalDist().inv_cdf(level / 100) * stddev for level in levels)
        )
        return _build_result_struct(mean, quantiles, F.col(f"{name}.error")).alias(name)

    return [
        fitted.withColumn("step", F.explode(F.lit([*range(1, horizon + 1)]))).select(
            *FORECAST_KEY, *map(build_gaussian_result, names)
        )
    ]


def _forecast_with_trees(
    series: DataFrame, settings: AutoSettings, levels: Sequence[int]
) -> list[DataFrame]:
    """Forecast with the tree candidates at one cutoff. Both share the step 1 model, which is fitted only once."""
    use_direct, use_recursive = (
        name in settings.candidates for name in ("direct_trees", "recursive_trees")
    )

    def forecast_step(step: int) -> list[DataFrame]:
        model = BandedTrees.of(
            fit_trees(series, step, settings.seed, settings.tree_settings), series, step
        )
        forecasts = (
            {"direct_trees": direct_quantiles(series, model, levels)}
            if use_direct
            else {}
        )
        if use_recursive and step == 1:
            forecasts["recursive_trees"] = recursive_quantiles(
                series, model, settings.horizon, levels
            )
        result_struct = _build_result_struct(
            F.col("mean_tn"), F.col("quantiles"), F.lit(None)
        )
        return [
            materialize(df.select(*FORECAST_KEY, result_struct.alias(name)))
            for name, df in forecasts.items()
        ]

    steps = range(1, 1 + (settings.horizon if use_direct else use_recursive))
    return sum(
        run_concurrently(
            series.sparkSession, [partial(forecast_step, step) for step in steps]
        ),
        [],
    )


def get_candidate_names(settings: AutoSettings) -> list[str]:
    """Return the names of the requested candidates, always including the fallback."""
    if unsupported := set(settings.candidates) - set(CANDIDATES):
        raise ValueError(
            f"{sorted(unsupported)} give no distribution here; choose from {CANDIDATES}"
        )
    return [name for name in CANDIDATES if name in (FALLBACK, *settings.candidates)]


def forecast_candidate_distributions(
    panel: DataFrame, settings: AutoSettings, levels: Sequence[int] = QUANTILE_LEVELS
) -> DataFrame:
    """Fit every candidate to a materialized panel at each validation cutoff and the origin, with no time limit.

    Returns one row per series, cutoff and step, with the ``actual`` and a struct of ``mean_tn``, ``quantiles`` and
    ``error`` per candidate. Failures fall back to the seasonal naive distribution, with the reason in ``error``.
    """
    names = get_candidate_names(settings)
    cutoffs = [
        *validation_cutoffs(settings.origin, settings.horizon, settings.windows),
        settings.origin,
    ]
    panel = panel.filter(F.col("period") <= month_start_date(settings.origin))
    series = materialize(collect_calendar_histories(panel, cutoffs))
    tasks = [
        partial(
            _forecast_per_series,
            series,
            [name for name in names if name in CALENDAR_MODELS],
            settings.horizon,
            levels,
        )
    ]
    for cutoff in cutoffs:
        tasks.append(
            partial(
                _forecast_with_trees,
                series.filter(F.col("cutoff") == month_start_date(cutoff)),
                settings,
                levels,
            )
        )
    results = [
        df
        for task_results in run_concurrently(panel.sparkSession, tasks)
        for df in task_results
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    merged = unioned.groupBy(*FORECAST_KEY).agg(
        *(F.any_value(name, True).alias(name) for name in names)
    )

    def apply_fallback(name: str) -> Column:
        candidate, naive = F.col(name), F.col(FALLBACK)
        is_valid = is_finite(candidate.mean_tn) & F.forall(
            candidate.quantiles, lambda value: is_finite(value)
        )
        fallback = _build_result_struct(
            naive.mean_tn,
            naive.quantiles,
            F.coalesce(candidate.error, F.lit(NOT_FINITE_ERROR)),
        )
        return F.when(is_valid, candidate).otherwise(fallback).alias(name)

    actuals = panel.select("product_id", "period", F.col("tn").alias("actual"))
    with_actuals = merged.withColumn("period", F.add_months("cutoff", "step")).join(
        actuals, ["product_id", "period"], "left"
    )
    return with_actuals.select(*FORECAST_KEY, "actual", *map(apply_fallback, names))


def fit_blend_weights(
    forecasts: DataFrame, names: Sequence[str], levels: Sequence[int] = QUANTILE_LEVELS
) -> dict[str, float]:
    """Fit the weights that minimize the loss of the averaged quantiles on materialized rows with an ``actual``."""
    exploded_levels = F.posexplode(F.lit(list(levels))).alias("index", "percent")
    by_level = forecasts.filter("actual IS NOT NULL").select("*", exploded_levels)
    quantiles = [F.col(name).quantiles[F.col("index")].alias(name) for name in names]
    validation_rows = by_level.select(
        "actual", F.expr("percent / 100 AS level"), *quantiles
    )
    return fit_quantile_weights(materialize(validation_rows), names)


def with_ensemble(
    forecasts: DataFrame,
    weights: dict[str, float],
    levels: Sequence[int] = QUANTILE_LEVELS,
) -> DataFrame:
    """Add the ``ensemble`` and unpivot to one row per ``model``, with one column per quantile (e.g. ``q10``)."""

    def build_forecast_exprs(name: str) -> list[str]:
        return [
            f"{name}.mean_tn",
            *(f"{name}.quantiles[{index}]" for index in range(len(levels))),
        ]

    models = {name: build_forecast_exprs(name) for name in weights}
    models["ensemble"] = [
        " + ".join(map("{}D * {}".format, weights.values(), terms))
        for terms in zip(*models.values())
    ]
    columns = ["model", "mean_tn", *(f"q{level}" for level in levels)]
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in models.items()
    )
    stacked = forecasts.selectExpr(
        *FORECAST_KEY,
        "actual",
        f"stack({len(models)}, {stack_args}) AS ({', '.join(columns)})",
    )
    return stacked.select("model", *FORECAST_KEY, *columns[1:], "actual")


def weighted_quantile_loss(levels: Sequence[int] = QUANTILE_LEVELS) -> Column:
    """Return the aggregate 2 * sum(pinball loss) / sum(abs(actual)), averaged over levels; null if all actuals are 0."""
    pinball_losses = (
        f"greatest({level} * (actual - q{level}), {level - 100} * (actual - q{level}))"
        for level in levels
    )
    return F.expr(
        f"try_divide(sum({' + '.join(pinball_losses)}) / {50 * len(levels)}, sum(abs(actual)))"
    )
