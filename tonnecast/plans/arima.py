"""Per-series automatic ARIMA jobs, run in checkpointed passes."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import (
    HORIZON,
    IDEAL_NOISE_SIGMA,
    NOISE_SIGMA,
    ORIGIN,
    SEED,
    VALIDATION_WINDOWS,
)
from tonnecast.functions.periods import validation_cutoffs
from tonnecast.functions.tonnes import (
    array_mean,
    clip_non_negative,
    exact_sum,
    finite_or_null,
    is_finite,
)
from tonnecast.models.autoregression import first_order_forecast
from tonnecast.models.fixed_arima import check_order
from tonnecast.operators.joins import union_with_label
from tonnecast.operators.panel import (
    add_noise,
    explode_cutoffs,
    collect_histories,
    filter_by_keys,
)
from tonnecast.operators.per_series import (
    apply_to_each,
    forecast_arima_with_fallback,
    forecast_arima,
    forecast_arima_intervals,
    forecast_fixed_arima,
)
from tonnecast.operators.scoring import total_error_rate
from tonnecast.plans import inputs
from tonnecast.plans.passes import Run, run_passes
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.progress import IMPORTED
from tonnecast.sources.tables import read_table

# (sigma, seed) for successive runs on the ideal dataset: initial run, identical rerun, new seed, no noise.
IDEAL_RERUNS = (
    (IDEAL_NOISE_SIGMA, SEED),
    (IDEAL_NOISE_SIGMA, SEED),
    (IDEAL_NOISE_SIGMA, 7),
    (0.0, 7),
)


def _load_target_histories(
    spark: SparkSession, data_dir: str, origin: int
) -> DataFrame:
    return materialize(
        collect_histories(inputs.target_panel(spark, data_dir, last=origin))
    )


def _with_n_obs(products: DataFrame, series: DataFrame) -> DataFrame:
    lengths_df = series.select("product_id", F.size("history").alias("n_obs"))
    return products.join(lengths_df, "product_id", "left").fillna(0, "n_obs")


def _run_two_passes(run: Run, data_dir: str, resume: bool) -> DataFrame:
    """Run both passes over the targets. The forecast file is written only once they are complete."""
    experiment = run.experiment
    with inputs.audited_target_panel(experiment, data_dir, run.origin) as panel:
        series = materialize(collect_histories(add_noise(panel, run.sigma, run.seed)))
    work_df = run.checkpoint.work_list(
        inputs.targets(experiment.spark, data_dir),
        restart=not resume,
        with_adopted=False,
    )
    forecasts_df = run_passes(run, series, work_df)
    experiment.write_forecast(forecasts_df, run.name)
    return _with_n_obs(forecasts_df, series).select(
        "product_id", "n_obs", "model", "tn", "run"
    )


def arima_two_pass_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    noisy: bool = False,
    sigma: float = NOISE_SIGMA,
    seed: int = SEED,
    resume: bool = False,
    chunks: int = 0,
    exact: bool = False,
) -> DataFrame:
    """Write ``arima.csv`` using seasonal ARIMA for targets with two years of data and non-seasonal ARIMA otherwise.

    With ``noisy``, noise is added to the series first and the file gets a different name. With ``resume``,
    checkpoints in ``output`` from an interrupted run with the same parameters and sales are reused. ``chunks``
    is the number of checkpointed chunks per pass, by default one for every few minutes of work. With ``exact``,
    models are selected and fitted by exact likelihood, which is slower and somewhat more accurate.
    """
    experiment = Experiment(spark, output)
    sigma = sigma if noisy else 0.0
    fingerprints = inputs.input_fingerprints(spark, data_dir, "sell_in")
    run = Run(
        experiment,
        inputs.variant_name("arima", sigma),
        origin,
        horizon,
        fingerprints,
        sigma,
        seed,
        chunks,
        exact,
    )
    return _run_two_passes(run, data_dir, resume).drop("run")


class _InjectedFailure(Exception):
    """Raised to interrupt the first run of a failure recovery test."""


def interrupted_pass_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    chunks: int = 4,
) -> DataFrame:
    """Test recovery by failing the two-pass ARIMA halfway through its seasonal pass, then resuming it.

    This shows the cost of an interruption on the configured storage. The second run restores its state from the
    output directory alone. The ``run`` column identifies which run saved each forecast, and
    ``reports/arima_run_<n>.json`` records what each run reused, fitted and left unresolved.
    """
    if chunks < 2:
        raise ValueError(
            f"a pass needs two chunks to be stopped between them, got {chunks}"
        )

    def fail_halfway(model: str, chunk: int) -> None:
        if chunk > chunks // 2:
            raise _InjectedFailure

    fingerprints = inputs.input_fingerprints(spark, data_dir, "sell_in")
    run = Run(
        Experiment(spark, output), "arima", origin, horizon, fingerprints, chunks=chunks
    )
    with suppress(_InjectedFailure):
        _run_two_passes(replace(run, on_fitted=fail_halfway), data_dir, resume=False)
    return _run_two_passes(run, data_dir, resume=True)


def arima_resume_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Resume from checkpointed forecasts, fit only the pending targets, and write ``arima.csv``.

    Values in ``forecast_checkpoint`` take precedence over those saved in ``output`` for the same sales.
    """
    run = Run(
        Experiment(spark, output),
        "arima",
        origin,
        horizon,
        inputs.input_fingerprints(spark, data_dir, "sell_in"),
    )
    run.checkpoint.adopt(read_table(spark, data_dir, "forecast_checkpoint"))
    work_df = run.checkpoint.work_list(inputs.targets(spark, data_dir))
    panel = filter_by_keys(
        inputs.product_panel(spark, data_dir, last=origin), work_df.filter("pending")
    )
    forecasts_df = run_passes(run, materialize(collect_histories(panel)), work_df)
    run.experiment.write_forecast(forecasts_df, run.name)
    source = F.when(F.col("pending"), "unresolved").when(
        F.col("model") == IMPORTED, "saved"
    )
    return forecasts_df.select(
        "product_id", source.otherwise("computed").alias("source"), "tn"
    )


def forecast_seasonal_arima(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return each target's seasonal ARIMA orders and forecast, with a ``status`` of ok, short or failed.

    Failure reasons are recorded in the ``seasonal_arima_fits`` table.
    """
    series = _load_target_histories(spark, data_dir, origin)
    fits_df = Experiment(spark, output).keep_fits(
        "seasonal_arima", forecast_arima(series, True, horizon)
    )
    targets_df = _with_n_obs(inputs.targets(spark, data_dir), series)
    forecasts_df = fits_df.select("product_id", "status", "arima_order", "tn")
    return targets_df.join(forecasts_df, "product_id", "left").fillna("short", "status")


def forecast_plain_arima(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the non-seasonal ARIMA orders and forecast for every target series, regardless of length.

    If the order search fails, the series falls back to order (0, 0, 0), which forecasts its mean. Failure
    reasons are recorded in the ``plain_arima_fits`` table.
    """
    series = _load_target_histories(spark, data_dir, origin).withColumn(
        "mean_tn", array_mean("history")
    )
    fits_df = Experiment(spark, output).keep_fits(
        "plain_arima", forecast_arima(series, False, horizon)
    )
    return fits_df.select(
        "product_id",
        "n_obs",
        F.coalesce("arima_order", F.lit([0, 0, 0])).alias("arima_order"),
        F.coalesce("tn", clip_non_negative("mean_tn")).alias("tn"),
    )


def arima_likelihood_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit each target's ARIMA by exact likelihood and return its unclipped forecast and central prediction interval.

    The differenced series minus ``mu`` follows an ARMA process with coefficients ``ar`` and ``ma`` (seasonal
    polynomials expanded) and innovation variance ``sigma2``. Series that have fewer than six observations, are
    constant after differencing or fail to fit get only a point forecast. Failure reasons are recorded in the
    ``likelihood_arima_fits`` table.
    """
    fits_df = forecast_arima_intervals(
        _load_target_histories(spark, data_dir, origin), horizon, confidence
    )
    return (
        Experiment(spark, output)
        .keep_fits("likelihood_arima", fits_df)
        .drop("status", "error")
    )


def forecast_fixed_order_arima(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    order: Sequence[int] = (1, 1, 1),
) -> DataFrame:
    """Fit an ARIMA of ``order`` p, d, q (at most 3, 2, 3) without a constant to every target series.

    The coefficient columns are ``ar`` and ``ma``, plus ``ar2`` and so on for higher orders. The coefficients
    and ``tn`` are null for series with fewer than p + d + q + 3 observations.
    """
    check_order(order)
    series = _load_target_histories(spark, data_dir, origin)
    fits_df = Experiment(spark, output).keep_fits(
        "fixed_arima", forecast_fixed_arima(series, order, horizon)
    )
    coefficients = [
        F.get(name, lag).alias(f"{name}{lag + 1}" if lag else name)
        for name, n_lags in (("ar", order[0]), ("ma", order[2]))
        for lag in range(max(n_lags, 1))
    ]
    lengths_df = series.select("product_id", F.size("history").alias("n_obs"))
    return lengths_df.join(
        fits_df.select("product_id", *coefficients, "tn"), "product_id", "left"
    )


def backtest_arima(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Refit both passes at earlier cut-offs and join the forecasts to actual sales."""
    panel = materialize(inputs.target_panel(spark, data_dir, last=origin))
    backtest_df = explode_cutoffs(panel, validation_cutoffs(origin, horizon, windows))
    keys = ["cutoff", "product_id"]
    series = materialize(
        collect_histories(backtest_df.filter("period <= cutoff"), keys)
    )
    actuals_df = backtest_df.filter(
        F.col("period") == F.add_months("cutoff", horizon)
    ).withColumnRenamed("tn", "actual")
    return (
        forecast_arima_with_fallback(series, horizon)
        .join(actuals_df, keys, "left")
        .select(*keys, "model", "tn", "actual")
    )


def apply_per_series(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN
) -> DataFrame:
    """Forecast each target with an AR(1) model, reporting success or failure per series."""
    fits_df = apply_to_each(
        _load_target_histories(spark, data_dir, origin), first_order_forecast
    )
    return fits_df.select("product_id", "n_obs", "status", "tn", "error")


def _load_ideal_panel(spark: SparkSession, data_dir: str, origin: int) -> DataFrame:
    """Load the ideal series up to ``origin``. They already have one row per month; ``period`` only orders the rows."""
    history_df = read_table(spark, data_dir, "ideal_history").withColumnRenamed(
        "periodo", "period"
    )
    return history_df.filter((F.col("period") <= origin) & is_finite("tn"))


def _fit_and_score_ideal(
    run: Run, data_dir: str, restart: bool, report_name: str
) -> DataFrame:
    """Fit the pending products in the ground truth table, then score the full forecast."""
    experiment = run.experiment
    truth_df = read_table(experiment.spark, data_dir, "ideal_truth")
    with inputs.audited(
        experiment, _load_ideal_panel(experiment.spark, data_dir, run.origin), truth_df
    ) as panel:
        series = materialize(collect_histories(add_noise(panel, run.sigma, run.seed)))
    work_df = run.checkpoint.work_list(truth_df.select("product_id"), restart)
    forecasts_df = run_passes(run, series, work_df, ["seasonal"])
    evaluation_df = _with_n_obs(truth_df, series).join(
        forecasts_df.select("product_id", "tn"), "product_id"
    )
    actual = finite_or_null("tn_real")
    metrics = evaluation_df.agg(
        total_error_rate(finite_or_null("tn") - actual, actual).alias(
            "total_error_rate"
        ),
        F.count_if(F.isnull("tn")).alias("unresolved"),
    ).first()
    experiment.report(report_name, **metrics.asDict())
    source = (
        F.when(F.isnull("tn"), "unresolved")
        .when(F.col("pending"), "computed")
        .otherwise("saved")
    )
    return (
        evaluation_df.join(work_df.select("product_id", "pending"), "product_id")
        .withColumns(
            {
                "total_error_rate": F.lit(metrics.total_error_rate).cast("double"),
                "source": source,
            }
        )
        .drop("pending")
    )


def ideal_world_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    sigma: float = 0.0,
    seed: int = SEED,
    restart: bool = False,
) -> DataFrame:
    """Evaluate the seasonal ARIMA against ground truth on the ideal dataset of prepared, regular series.

    A positive ``sigma`` adds noise to the series first. Unless ``restart`` is set, the job reuses checkpoints
    in ``output`` from a run with the same noise, seed and series.
    """
    fingerprints = inputs.input_fingerprints(spark, data_dir, "ideal_history")
    run = Run(
        Experiment(spark, output), "ideal", origin, horizon, fingerprints, sigma, seed
    )
    return _fit_and_score_ideal(run, data_dir, restart, "ideal_score").drop("source")


def ideal_resume_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    runs: Sequence[tuple[float, int]] = IDEAL_RERUNS,
    restart: bool = False,
) -> DataFrame:
    """Forecast the ideal dataset for each sigma and seed in one output directory, refitting only when either changes.

    ``source`` indicates whether each ``run`` reused a saved forecast, computed it, or left it unresolved.
    """
    experiment = Experiment(spark, output)
    fingerprints = inputs.input_fingerprints(spark, data_dir, "ideal_history")
    results = {}
    for run_number, (sigma, seed) in enumerate(runs, 1):
        run = Run(experiment, "ideal", origin, horizon, fingerprints, sigma, seed)
        results[run_number] = _fit_and_score_ideal(
            run, data_dir, restart, f"ideal_score_{run_number}"
        )
    return union_with_label("run", results).select(
        "run", "product_id", "n_obs", "source", "tn"
    )


def ideal_noise_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    sigma: float = IDEAL_NOISE_SIGMA,
    seed: int = SEED,
) -> DataFrame:
    """Measure how much seasonal ARIMA accuracy on the ideal dataset degrades when noise is added to the history."""
    experiment = Experiment(spark, output)
    truth_df = read_table(spark, data_dir, "ideal_truth").filter(is_finite("tn_real"))
    panel = filter_by_keys(_load_ideal_panel(spark, data_dir, origin), truth_df)
    variants = {"plain": panel, "noisy": add_noise(panel, sigma, seed)}
    series = materialize(
        collect_histories(
            union_with_label("variant", variants), ["variant", "product_id"]
        )
    )
    fits_df = experiment.table("ideal_forecasts", ["variant"]).replace(
        forecast_arima(series, True, horizon)
    )

    def score_variant(variant: str) -> DataFrame:
        evaluation_df = truth_df.join(
            fits_df.filter(F.col("variant") == variant), "product_id", "left"
        )
        total_abs_error = F.coalesce(
            F.sum(F.abs(F.col("tn") - F.col("tn_real"))), F.lit(0.0)
        )
        return evaluation_df.agg(
            F.count("status").alias("n_eligible"),
            F.count("tn").alias("n_scored"),
            F.try_divide(total_abs_error, exact_sum("tn_real")).alias(
                "total_error_rate"
            ),
        )

    return union_with_label(
        "variant", {variant: score_variant(variant) for variant in variants}
    )
