"""Automatic forecasting jobs: a validated ensemble of five model types, and standalone forecasts for each."""

import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import (
    AUTO_NOISE_SIGMA,
    HORIZON,
    ORIGIN,
    QUANTILE_LEVELS,
    SEED,
    TIME_LIMIT_SECONDS,
    TREE_DEPTH,
    NUM_TREES,
    VALIDATION_WINDOWS,
)
from tonnecast.functions.periods import month_start, shift_month
from tonnecast.operators import automatic, networks
from tonnecast.operators.automatic import (
    CANDIDATES,
    AutoSettings,
    GlobalCandidates,
    Ensemble,
    ModelCache,
)
from tonnecast.operators.panel import add_noise
from tonnecast.operators.per_series import (
    explode_forecast_steps,
    forecast_smoothing,
    theta_forecasts,
)
from tonnecast.operators.scoring import total_error_rate
from tonnecast.operators.trees import TreeSettings
from tonnecast.plans import inputs
from tonnecast.session import materialize, run_concurrently, create_local_dataframe
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.model_store import NETWORK_FORMAT, GBT_FORMAT, ModelStore


def shared_model_store(
    experiment: Experiment, name: str, sigma: float = 0.0
) -> ModelStore:
    """Return the experiment's store for a neural network or gradient-boosted model."""
    folder = experiment.path("models", inputs.variant_name(name, sigma))
    return ModelStore(
        experiment.spark,
        folder,
        NETWORK_FORMAT if name in networks.KINDS else GBT_FORMAT,
    )


def ensemble_store(
    experiment: Experiment, metric: str, sigma: float = 0.0
) -> ModelStore:
    """Return the experiment's store for the ensemble weights selected by ``metric`` and their settings."""
    return ModelStore(
        experiment.spark, experiment.path("models", _run_name(metric, sigma))
    )


def _run_name(metric: str, sigma: float = 0.0) -> str:
    return inputs.variant_name(f"auto_{metric}", sigma)


def _create_model_cache(
    experiment: Experiment, data_dir: str, settings: AutoSettings, sigma: float = 0.0
) -> ModelCache:
    """Create a cache for global models trained at the origin, valid while inputs and settings are unchanged."""
    common_params = {
        "origin": settings.origin,
        "seed": settings.seed,
        "sigma": sigma,
        "inputs": inputs.input_fingerprints(
            experiment.spark, data_dir, "sell_in", "forecast_targets"
        ),
    }

    def load_or_train(name: str, cutoff: int, train):
        if cutoff != settings.origin:
            return train()
        model_params = (
            {"horizon": settings.horizon}
            if name in networks.KINDS
            else asdict(settings.tree_settings)
        )
        model, _ = shared_model_store(experiment, name, sigma).reuse_or_train(
            common_params | model_params, train
        )
        return model

    return load_or_train


def forecast_exponential_smoothing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each target product with its best-fitting exponential smoothing model.

    A series that fails to fit falls back to the seasonal naive forecast; ``smoothing_fits`` records the reason.
    """
    fits = forecast_smoothing(inputs.target_calendars(spark, data_dir, origin), horizon)
    saved_fits = Experiment(spark, output).keep_fits("smoothing", fits)
    return explode_forecast_steps(saved_fits).select(
        "product_id", "period", "tn", "trend", "season"
    )


def forecast_theta(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each target product with the dynamic optimized theta method.

    A series that fails to fit falls back to the seasonal naive forecast; ``theta_fits`` records the reason.
    """
    fits = theta_forecasts(inputs.target_calendars(spark, data_dir, origin), horizon)
    return explode_forecast_steps(
        Experiment(spark, output).keep_fits("theta", fits)
    ).select("product_id", "period", "tn")


def _forecast_single_candidate(
    name: str, experiment: Experiment, data_dir: str, settings: AutoSettings
) -> DataFrame:
    series = inputs.target_calendars(experiment.spark, data_dir, settings.origin)
    candidates = GlobalCandidates(
        series,
        [settings.origin],
        settings,
        _create_model_cache(experiment, data_dir, settings),
    )
    return explode_forecast_steps(candidates.forecasts(name)).select(
        "product_id", "period", "tn"
    )


def forecast_direct_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    seed: int = SEED,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Forecast with one global gradient-boosted model per horizon step, and save the models."""
    settings = AutoSettings(
        origin, horizon, seed=seed, tree_settings=TreeSettings(trees, depth)
    )
    return _forecast_single_candidate(
        "direct_trees", Experiment(spark, output), data_dir, settings
    )


def forecast_recursive_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    seed: int = SEED,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Forecast recursively with a single one-step-ahead gradient-boosted model, and save the model."""
    settings = AutoSettings(
        origin, horizon, seed=seed, tree_settings=TreeSettings(trees, depth)
    )
    return _forecast_single_candidate(
        "recursive_trees", Experiment(spark, output), data_dir, settings
    )


def _fit_and_store_candidates(
    experiment: Experiment,
    name: str,
    data_dir: str,
    settings: AutoSettings,
    sigma: float,
    from_origin: bool,
) -> DataFrame:
    """Fit all candidates, store their forecasts, and report seasonal naive fallbacks."""
    with inputs.audited_target_panel(experiment, data_dir, settings.origin) as panel:
        panel = materialize(add_noise(panel, sigma, settings.seed))
    model_cache = _create_model_cache(experiment, data_dir, settings, sigma)
    forecasts = automatic.forecast_candidates(panel, settings, from_origin, model_cache)
    saved_forecasts = experiment.table(f"{name}_candidates").replace(forecasts)
    experiment.report_failures(
        f"{name}_fallbacks", saved_forecasts.select(F.inline("fallbacks"))
    )
    return saved_forecasts


def _fit_and_save_ensemble(
    experiment: Experiment,
    forecasts: DataFrame,
    settings: AutoSettings,
    sigma: float = 0.0,
) -> Ensemble:
    ensemble = automatic.build_ensemble(forecasts, settings.metric)
    experiment.report(
        f"{_run_name(settings.metric, sigma)}_validation", **vars(ensemble.blend)
    )
    ensemble_store(experiment, settings.metric, sigma).save(
        vars(ensemble.blend), asdict(settings) | {"sigma": sigma}
    )
    return ensemble


def train_ensemble(
    experiment: Experiment,
    data_dir: str,
    settings: AutoSettings,
    sigma: float = 0.0,
    from_origin: bool = True,
) -> Ensemble:
    """Validate the candidates and fit the ensemble, storing candidate forecasts, scores, weights and parameters."""
    name = _run_name(settings.metric, sigma)
    forecasts = _fit_and_store_candidates(
        experiment, name, data_dir, settings, sigma, from_origin
    )
    return _fit_and_save_ensemble(experiment, forecasts, settings, sigma)


def _final_step_forecast(ensemble: Ensemble, settings: AutoSettings) -> DataFrame:
    forecasts = ensemble.from_origin(settings.origin)
    return forecasts.filter(F.col("step") == settings.horizon).withColumnRenamed(
        "mean_tn", "tn"
    )


def auto_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    metric: str = "rmse",
    candidates: Sequence[str] = CANDIDATES,
    time_limit: float = TIME_LIMIT_SECONDS,
    noisy: bool = False,
    sigma: float = AUTO_NOISE_SIGMA,
    seed: int = SEED,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Write ``auto_<metric>.csv``: the validated ensemble's forecast for the last month of the horizon.

    ``metric`` is ``rmse``, ``mae``, ``total_error_rate``, or the scale-free ``mape``, ``mase`` or
    ``median_relative_error``. ``candidates`` may also include the ``recurrent`` and ``attention`` networks. No
    candidate starts after ``time_limit`` seconds. With ``noisy``, noise is added to the series first and the
    results are stored under a separate name.
    """
    experiment = Experiment(spark, output)
    sigma = sigma if noisy else 0.0
    settings = AutoSettings(
        origin,
        horizon,
        windows,
        metric,
        candidates,
        time_limit,
        seed,
        TreeSettings(trees, depth),
    )
    ensemble = train_ensemble(experiment, data_dir, settings, sigma)
    return experiment.write_forecast(
        _final_step_forecast(ensemble, settings), _run_name(metric, sigma)
    )


def auto_forecast_quantiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    metric: str = "rmse",
    candidates: Sequence[str] = CANDIDATES,
    time_limit: float = math.inf,
    seed: int = SEED,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Store and return the ensemble mean and nine quantiles for each target product and forecast month."""
    experiment = Experiment(spark, output)
    settings = AutoSettings(
        origin,
        horizon,
        windows,
        metric,
        candidates,
        time_limit,
        seed,
        TreeSettings(trees, depth),
    )
    quantiles = train_ensemble(experiment, data_dir, settings).with_quantiles(origin)
    forecasts = quantiles.select(
        "product_id", month_start(), "mean_tn", *[f"q{q}" for q in QUANTILE_LEVELS]
    )
    return experiment.table(f"{_run_name(metric)}_quantiles").replace(forecasts)


def auto_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    metric: str = "rmse",
    candidates: Sequence[str] = CANDIDATES,
    time_limit: float = math.inf,
    seed: int = SEED,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Compare all candidates and the ensemble optimized for ``metric`` on the validation windows."""
    settings = AutoSettings(
        origin,
        horizon,
        windows,
        metric,
        candidates,
        time_limit,
        seed,
        TreeSettings(trees, depth),
    )
    return train_ensemble(
        Experiment(spark, output), data_dir, settings, from_origin=False
    ).leaderboard()


def metric_choice_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
    metrics: Sequence[str] = ("rmse", "mape", "mase"),
    candidates: Sequence[str] = CANDIDATES,
    seed: int = SEED,
) -> DataFrame:
    """Build one ensemble per metric from the same candidates and compare their holdout errors.

    Writes ``auto_<metric>.csv`` for each metric. ``score`` and ``weight`` come from the validation windows only;
    ``total_error_rate`` is measured against actuals for the forecast month. All candidates are fitted, with no
    time limit.
    """
    experiment = Experiment(spark, output)
    month = shift_month(origin, horizon)
    base_settings = AutoSettings(
        origin, horizon, windows, candidates=candidates, seed=seed
    )
    variants = [
        replace(base_settings, metric=metric) for metric in dict.fromkeys(metrics)
    ]
    forecasts = _fit_and_store_candidates(
        experiment, "auto", data_dir, base_settings, sigma=0.0, from_origin=True
    )
    actuals = materialize(
        inputs.product_panel(spark, data_dir, month, month).selectExpr(
            "product_id", "tn AS sold"
        )
    )

    def evaluate(settings: AutoSettings) -> list[tuple]:
        ensemble = _fit_and_save_ensemble(experiment, forecasts, settings)
        forecast = _final_step_forecast(ensemble, settings)
        blend = ensemble.blend
        experiment.write_forecast(forecast, _run_name(settings.metric))
        models = [*blend.weights, "ensemble"]
        scores = (blend.model_errors or {}) | {"ensemble": blend.error}
        joined = (
            forecast.withColumnRenamed("tn", "ensemble")
            .join(actuals, "product_id", "left")
            .fillna(0.0, "sold")
        )
        error_rates = joined.agg(
            *(
                total_error_rate(F.col(model) - F.col("sold"), "sold")
                for model in models
            )
        ).first()
        return [
            (
                settings.metric,
                model,
                scores.get(model),
                blend.weights.get(model),
                error_rate,
            )
            for model, error_rate in zip(models, error_rates)
        ]

    rows = [
        row
        for result in run_concurrently(
            spark, [partial(evaluate, variant) for variant in variants]
        )
        for row in result
    ]
    return create_local_dataframe(
        spark,
        rows,
        "metric string, model string, score double, weight double, total_error_rate double",
    )
