"""Common entry point for the forecast jobs, with one output folder per experiment."""

import inspect
import math
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import COHORT, HORIZON, ORIGIN, SEED
from tonnecast.functions.periods import date_to_month, month_start_date, shift_month
from tonnecast.operators.joins import union_with_label
from tonnecast.operators.panel import collect_histories
from tonnecast.operators.scoring import score_runs, get_target_actuals
from tonnecast.plans import (
    arima,
    automatic,
    baselines,
    ingestion,
    inputs,
    regression,
    validation,
)
from tonnecast.session import get_shared_folder, run_concurrently
from tonnecast.sources import files
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.run_store import folder_name
from tonnecast.sources.tables import read_table, table_path

# Maps each method to its job and the name of the forecast file it writes.
METHODS = {
    "last": (baselines.naive_last_value_job, "naive_last"),
    "mean": (baselines.naive_mean_job, "naive_mean"),
    "same_month": (baselines.naive_same_month_job, "naive_same_month"),
    "naive_blend": (validation.ensemble_forecast, "naive_blend_rmse"),
    "regression": (regression.lag_regression_noisy_job, "regression"),
    "arima": (arima.arima_two_pass_job, "arima"),
    "auto": (automatic.auto_forecast_job, "auto_rmse"),
}

# Default baseline experiments: (name, method, origin, horizon).
BASELINE_EXPERIMENTS = (
    ("last", "last", 201912, 2),
    ("mean", "mean", 201906, 1),
    ("same_month", "same_month", 201910, 3),
)

# Default regression experiments: (name, cohort, noise sigma, seed).
REGRESSION_EXPERIMENTS = (
    ("plain", "large", 0.0, SEED),
    ("noisy", "main", 0.3, SEED),
    ("reseeded", "large", 0.2, 7),
)


def _create_child_experiment(
    spark: SparkSession, output: str | None, experiment: str
) -> Experiment:
    is_path_safe = re.fullmatch("[a-z0-9][a-z0-9_-]*", experiment)
    return Experiment(
        spark,
        Experiment(spark, output).path(
            experiment if is_path_safe else folder_name(experiment)
        ),
    )


def _build_method_options(
    method: str, cohort: str, sigma: float, seed: int, time_limit: float
) -> dict:
    """Return the options the method's job accepts, rejecting a cohort, sigma or time limit it would ignore."""
    job_params = inspect.signature(METHODS[method][0]).parameters
    if sigma < 0:
        raise ValueError(f"sigma must not be negative, got {sigma}")
    for name, is_set in (
        ("cohort", cohort != COHORT),
        ("sigma", sigma > 0),
        ("time_limit", time_limit < math.inf),
    ):
        if is_set and name not in job_params:
            raise ValueError(f"the method {method!r} takes no {name}")
    options = {
        "cohort": cohort,
        "noisy": sigma > 0,
        "sigma": sigma,
        "seed": seed,
        "time_limit": time_limit,
    }
    return {name: value for name, value in options.items() if name in job_params}


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = "baseline",
    method: str = "same_month",
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
    sigma: float = 0.0,
    seed: int = SEED,
    time_limit: float = math.inf,
) -> DataFrame:
    """Run the forecast job for ``method``, writing to the experiment's subfolder of ``output``.

    The methods are last, mean, same_month, naive_blend, regression, arima and auto. The last three accept a
    noise level ``sigma``; regression also accepts ``cohort``, and auto ``time_limit``. Parameters are validated
    before anything is written, and are recorded with the run. Returns the forecast file's rows with the
    forecast month added.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; choose from {', '.join(METHODS)}")
    if not isinstance(horizon, int) or horizon < 1:
        raise ValueError(
            f"the horizon must be a positive number of months, got {horizon!r}"
        )
    period = month_start_date(shift_month(origin, horizon))
    options = _build_method_options(method, cohort, sigma, seed, time_limit)

    child_experiment, (job, file_name) = (
        _create_child_experiment(spark, output, experiment),
        METHODS[method],
    )
    job(spark, data_dir, child_experiment.folder, origin, horizon, **options)
    settings = {
        "method": method,
        "origin": origin,
        "horizon": horizon,
        "cohort": cohort,
        "sigma": sigma,
        "seed": seed,
    }
    if time_limit < math.inf:
        settings["time_limit"] = time_limit
    child_experiment.report(
        "parameters", experiment=experiment, input=data_dir, **settings
    )
    forecast = child_experiment.read_forecast(inputs.variant_name(file_name, sigma))
    return forecast.select("product_id", F.lit(period).alias("period"), "tn")


def replay_experiment(
    spark: SparkSession,
    recorded_dir: str,
    output: str | None = None,
    experiment: str = "replay",
) -> DataFrame:
    """Rerun an experiment from the parameters recorded in ``recorded_dir``, under the name ``experiment``."""
    params = Experiment(spark, recorded_dir).read_report("parameters") | {
        "experiment": experiment
    }
    return run_experiment(spark, params.pop("input"), output, **params)


def _read_regression_experiment(experiment: Experiment) -> DataFrame:
    """Read a regression experiment's settings, input series and forecast."""
    params = experiment.read_report("parameters")
    name = inputs.variant_name("regression", params["sigma"])
    series = collect_histories(
        experiment.table(f"{name}_series").read()
    ).withColumnRenamed("history", "used_series")
    param_types = {"cohort": "string", "sigma": "double", "seed": "bigint"}
    param_cols = [
        F.lit(params[param]).cast(data_type).alias(param)
        for param, data_type in param_types.items()
    ]
    return (
        experiment.read_forecast(name)
        .join(series, "product_id")
        .select("product_id", *param_cols, "used_series", "tn")
    )


def replay_experiments_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiments: Sequence[tuple[str, str, float, int]] = REGRESSION_EXPERIMENTS,
) -> DataFrame:
    """Run regression experiments, each with its own cohort, noise level and seed.

    The last one is then rerun from its recorded parameters under the name ``replay``.
    """
    root = Experiment(spark, output).folder
    names = _validate_unique_names([*experiments, ("replay",)])
    run = partial(run_experiment, spark, data_dir, root, method="regression")
    tasks = [
        partial(run, name, cohort=cohort, sigma=sigma, seed=seed)
        for name, cohort, sigma, seed in experiments
    ]
    run_concurrently(spark, tasks)
    replay_experiment(
        spark, _create_child_experiment(spark, root, names[-2]).folder, root, "replay"
    )
    return union_with_label(
        "experiment",
        {
            name: _read_regression_experiment(
                _create_child_experiment(spark, root, name)
            )
            for name in names
        },
    )


def _validate_unique_names(experiments: Sequence[tuple]) -> list[str]:
    names = [name for name, *_ in experiments]
    if len(set(names)) < len(names):
        raise ValueError(f"experiment names must differ, got {names}")
    return names


def run_experiments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiments: Sequence[tuple[str, str, int, int]] = BASELINE_EXPERIMENTS,
) -> DataFrame:
    """Run uniquely named experiments concurrently and return the union of their forecasts."""
    names = _validate_unique_names(experiments)
    run = partial(run_experiment, spark, data_dir, Experiment(spark, output).folder)
    forecasts = run_concurrently(spark, [partial(run, *args) for args in experiments])
    return union_with_label("experiment", dict(zip(names, forecasts)))


def forecast_deliveries(
    spark: SparkSession,
    delivery_dir: str,
    output: str | None = None,
    sales_file: str = ingestion.DELIVERED_FILES["sell_in"],
    targets_file: str = ingestion.DELIVERED_FILES["forecast_targets"],
    methods: Sequence[str] = ("same_month",),
    cohorts_dir: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Stage the raw sales file and target list once, then write a forecast file for each method.

    Files already staged in ``output`` are not read again. The regression method requires ``cohorts_dir``,
    a folder containing the ``training_cohorts`` table.
    """
    if "regression" in methods and not cohorts_dir:
        raise ValueError("the regression needs cohorts_dir")
    root = Experiment(spark, output)
    staging = Experiment(spark, root.path("staged"))
    ingestion.stage_inputs(
        spark, delivery_dir, staging.folder, sales_file, "", "", targets_file
    )
    if cohorts_dir:
        staging.table("training_cohorts").replace(
            read_table(spark, cohorts_dir, "training_cohorts")
        )
    forecasts = run_experiments(
        spark,
        staging.folder,
        root.folder,
        [(name, name, origin, horizon) for name in methods],
    )
    return forecasts.select(F.col("experiment").alias("method"), "product_id", "tn")


def _write_aggregated_inputs(spark: SparkSession, data_dir: str, last: int) -> str:
    """Write the inputs to a scratch folder, with sales pre-aggregated by target product and month.

    Returns the folder path. The forecast jobs produce the same results from it while reading far fewer rows.
    """
    folder = files.create_scratch_folder(spark, get_shared_folder(spark))
    panel = inputs.target_panel(spark, data_dir, last=last)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("forecast_targets", "training_cohorts")
    }
    tables["sell_in"] = panel.select(
        date_to_month("period").alias("periodo"), "product_id", "tn"
    )
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, table_path(folder, name))
            for name, df in tables.items()
        ],
    )
    return folder


def compare_methods(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    methods: Sequence[str] = ("last", "mean", "same_month", "regression", "arima"),
) -> DataFrame:
    """Run each method as an experiment and score its forecast file against actual sales."""
    month = shift_month(origin, horizon)
    aggregated_dir = _write_aggregated_inputs(spark, data_dir, month)
    forecasts = run_experiments(
        spark,
        aggregated_dir,
        output,
        [(name, name, origin, horizon) for name in methods],
    )
    actuals = get_target_actuals(
        inputs.product_panel(spark, aggregated_dir, month, month),
        inputs.targets(spark, aggregated_dir),
    )
    scores = score_runs(
        forecasts.withColumnRenamed("experiment", "method"), actuals, run=["method"]
    )
    return scores.drop("actual_tn", "abs_error_tn")
