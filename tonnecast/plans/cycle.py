"""Monthly forecast cycle: train an ensemble once and apply it at each month-end close."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, ORIGIN, SEED
from tonnecast.functions.periods import shift_month
from tonnecast.operators.automatic import AutoSettings, Ensemble, forecast_candidates
from tonnecast.operators.ensemble import Blend
from tonnecast.plans import inputs
from tonnecast.plans.automatic import ensemble_store, shared_model_store, train_ensemble
from tonnecast.plans.stored_panel import passing_panel
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment

_KEY_COLUMNS = ["origin", "product_id", "step"]
_METRIC = "rmse"


def _model_folder(experiment: Experiment) -> Experiment:
    """Return a dedicated child experiment so that other jobs do not overwrite the cycle's models."""
    return Experiment(experiment.spark, experiment.path("cycle_model"))


def _saved_ensemble_forecasts(
    models: Experiment, panel: DataFrame, origin: int, fitted: DataFrame | None
) -> DataFrame:
    """Forecast with the saved global models and weights; smoothing and theta are fitted through ``origin``."""
    store = ensemble_store(models, _METRIC)
    blend = Blend(**store.load())
    horizon = store.parameters()["horizon"]
    settings = AutoSettings(origin, horizon, windows=0, candidates=list(blend.weights))
    candidate_forecasts = forecast_candidates(
        panel,
        settings,
        keep=lambda name, *_: shared_model_store(models, name).load(),
        fitted=fitted,
    )
    ensemble_forecasts = Ensemble(candidate_forecasts, blend).from_origin(origin)
    return ensemble_forecasts.selectExpr(
        "cutoff AS origin", "product_id", "step", "period", "mean_tn AS tn", "actual"
    )


def close_month(
    spark: SparkSession, data_dir: str, output: str | None = None, origin: int = ORIGIN
) -> DataFrame:
    """Forecast from ``origin`` with the ensemble saved in ``output``, and return the updated history.

    Existing rows in ``forecast_history`` are only updated to backfill ``actual`` once the forecast month
    has closed, so rerunning a month creates no duplicates.
    """
    return _close(Experiment(spark, output), data_dir, origin)


def _close(
    experiment: Experiment, data_dir: str, origin: int, fitted: DataFrame | None = None
) -> DataFrame:
    """Upsert new forecasts and backfilled actuals into ``forecast_history``.

    ``fitted`` holds the candidates' forecasts if they were just trained at ``origin`` on the same sales data.
    """
    panel = materialize(inputs.target_panel(experiment.spark, data_dir, last=origin))
    forecasts = _saved_ensemble_forecasts(
        _model_folder(experiment), panel, origin, fitted
    )
    table = experiment.table("forecast_history", ["origin"])
    table.create(forecasts.schema)

    history = table.read()
    actuals = panel.withColumnRenamed("tn", "actual")
    backfilled = (
        history.filter(F.isnull("actual"))
        .drop("actual")
        .join(actuals, ["product_id", "period"])
    )
    changes = forecasts.join(history, _KEY_COLUMNS, "left_anti").unionByName(backfilled)
    return table.upsert(materialize(changes), _KEY_COLUMNS)


def monthly_forecast_cycle_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    months: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Close the last ``months`` months through ``origin`` in order, using an ensemble trained at the earliest one.

    All candidates are fitted, with no time limit. An ensemble saved in ``output`` with the same settings is
    reused, even if new sales have arrived since. The sales are read once for all months.
    """
    if months < 1:
        raise ValueError(f"there must be a month to close, got {months}")
    experiment = Experiment(spark, output)
    origins = [shift_month(origin, offset) for offset in range(1 - months, 1)]
    models = _model_folder(experiment)
    settings = AutoSettings(origins[0], horizon, metric=_METRIC, seed=seed)
    with passing_panel(experiment, data_dir, origin) as aggregated_dir:
        forecasts_by_origin = {}
        if not ensemble_store(models, _METRIC).matches(
            asdict(settings) | {"sigma": 0.0}
        ):
            forecasts_by_origin[settings.origin] = train_ensemble(
                models, aggregated_dir, settings
            ).forecasts
        for month in origins:
            history = _close(
                experiment, aggregated_dir, month, forecasts_by_origin.get(month)
            )
    return history
