"""Lag regression jobs: a single linear model trained on a product cohort one year before the forecast origin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import (
    COHORT,
    HORIZON,
    LAGS,
    NOISE_SIGMA,
    ORIGIN,
    SEASON,
    SEED,
    VALIDATION_WINDOWS,
)
from tonnecast.functions.periods import shift_month, validation_cutoffs
from tonnecast.functions.tonnes import array_mean, exact_sum
from tonnecast.operators import regression
from tonnecast.operators.diagnostics import STATISTICS, run_diagnostic_tests
from tonnecast.operators.joins import (
    cross_join_scenarios,
    salted_join,
    union_with_label,
)
from tonnecast.operators.lags import LABEL
from tonnecast.operators.panel import add_noise, collect_histories, filter_by_keys
from tonnecast.operators.regression import (
    FEATURES,
    LinearFit,
    prediction,
    build_regression_rows,
)
from tonnecast.operators.scoring import total_error_rate
from tonnecast.operators.shares import sum_tonnes_by
from tonnecast.plans import inputs
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.model_store import ModelStore
from tonnecast.sources.tables import read_table


def _load_cohort_members(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    cohorts = read_table(spark, data_dir, "training_cohorts")
    return cohorts.filter(F.col("cohort") == cohort).select("product_id").distinct()


def _select_training_rows(rows: DataFrame, data_dir: str, cohort: str) -> DataFrame:
    return filter_by_keys(
        rows.filter("trains"), _load_cohort_members(rows.sparkSession, data_dir, cohort)
    )


def _rows(spark: SparkSession, data_dir: str, origin: int, horizon: int) -> DataFrame:
    return build_regression_rows(
        inputs.target_panel(spark, data_dir, last=origin), [origin], horizon
    )


def _fit_and_publish(
    experiment: Experiment, name: str, rows: DataFrame, train: DataFrame
) -> DataFrame:
    fit = regression.fit_one(train)
    experiment.report(f"{name}_summary", **regression.summarize_fit(fit))
    model_counts = {
        model: F.count_if(F.col("model") == model) for model in ("regression", "mean")
    }
    forecast = regression.predict_with_mean_fallback(rows, fit)
    with experiment.measuring(f"{name}_models", forecast, **model_counts) as observed:
        return experiment.publish(observed, name)


def lag_regression_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
) -> DataFrame:
    """Write ``regression.csv``: the model's forecast for targets with twelve values, else the mean."""
    experiment = Experiment(spark, output)
    with inputs.audited_target_panel(experiment, data_dir, origin) as panel:
        rows = build_regression_rows(panel, [origin], horizon)
    return _fit_and_publish(
        experiment, "regression", rows, _select_training_rows(rows, data_dir, cohort)
    )


def lag_regression_noisy_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
    sigma: float = NOISE_SIGMA,
    seed: int = SEED,
) -> DataFrame:
    """Run the lag regression on series with added noise and write the forecast under a variant name.

    The noisy series are also stored and returned with the forecast.
    """
    experiment = Experiment(spark, output)
    name = inputs.variant_name("regression", sigma)
    with inputs.audited_target_panel(experiment, data_dir, origin) as panel:
        noisy = experiment.table(f"{name}_series").replace(
            add_noise(panel, sigma, seed)
        )
    rows = build_regression_rows(noisy, [origin], horizon)
    forecast = _fit_and_publish(
        experiment, name, rows, _select_training_rows(rows, data_dir, cohort)
    )
    return forecast.join(
        collect_histories(noisy).withColumnRenamed("history", "noisy_series"),
        "product_id",
    )


def bottom_up_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast tonnes per customer and target product with one model, and write product totals to ``bottom_up.csv``.

    Missing months are filled with 0, and rows with a null customer ID are treated as a single customer.
    If no model can be fitted on the previous year, each customer-product pair falls back to its 12-month mean.
    Pair-level forecasts are stored in ``bottom_up_pairs``.
    """
    experiment = Experiment(spark, output)
    keys = ["customer_id", "product_id"]
    sales = inputs.sales(
        spark, data_dir, shift_month(origin, 1 - SEASON - LAGS), origin
    )
    lag_rows = materialize(
        regression.build_calendar_lag_rows(
            sum_tonnes_by(sales, [*keys, "period"]), keys, origin, horizon
        )
    )
    # Salt the join: at this grain, products with many customers are skewed keys.
    rows = salted_join(
        lag_rows,
        inputs.targets(spark, data_dir),
        ["product_id"],
        "customer_id",
        "left_semi",
    )
    fit = regression.fit_one(rows.filter("trains"))
    experiment.report("bottom_up_summary", **regression.summarize_fit(fit))

    tn = F.coalesce(prediction(), array_mean(F.array(*FEATURES))).alias("tn")
    forecasts = regression.with_coefs(rows.filter("NOT trains"), fit).select(*keys, tn)
    pairs = experiment.table("bottom_up_pairs").replace(forecasts)
    product_totals = experiment.publish(
        pairs.groupBy("product_id").agg(exact_sum("tn").alias("tn")), "bottom_up"
    )
    joined = salted_join(
        pairs,
        product_totals.withColumnRenamed("tn", "product_tn"),
        ["product_id"],
        "customer_id",
    )
    return joined.select(*keys, "tn", "product_tn")


def regression_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
) -> DataFrame:
    """Store and return the cohort's complete lag rows, and report how many members were kept or dropped."""
    experiment = Experiment(spark, output)
    complete_rows = _rows(spark, data_dir, origin, horizon).filter("trains")
    members = _load_cohort_members(spark, data_dir, cohort).join(
        complete_rows, "product_id", "left"
    )
    counts = {"kept": F.count(LABEL), "dropped": F.count_if(F.isnull(LABEL))}
    with experiment.measuring("cohort_members", members, **counts) as observed:
        train = observed.filter("trains").select("product_id", LABEL, *FEATURES)
        return experiment.table("training_set").replace(train)


def regression_coefficients(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
) -> DataFrame:
    """Return the coefficients with standard errors, significance and 95% confidence intervals."""
    train = _select_training_rows(
        _rows(spark, data_dir, origin, horizon), data_dir, cohort
    )
    return regression.build_coefficient_table(spark, regression.fit_one(train))


def regression_fit_report(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
) -> DataFrame:
    """Return goodness-of-fit metrics and residual diagnostics."""
    train = _select_training_rows(
        _rows(spark, data_dir, origin, horizon), data_dir, cohort
    )
    return regression.build_fit_report(train, regression.fit_one(train))


def regression_diagnostic_tests(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Compute the overall F-test, residual normality tests (Jarque-Bera, omnibus) and condition number per cohort.

    The statistics are null if the cohort's model cannot be fitted or fits perfectly.
    """
    members = read_table(spark, data_dir, "training_cohorts").distinct()
    train = materialize(
        _rows(spark, data_dir, origin, horizon)
        .filter("trains")
        .join(members, "product_id")
    )
    fits = materialize(regression.fit_by_group(train, "cohort"))
    train_counts = (
        members.select("cohort")
        .distinct()
        .join(fits.select("cohort", "n_train"), "cohort", "left")
    )
    statistic = F.explode(F.lit(list(STATISTICS))).alias("statistic")
    statistic_grid = train_counts.select("cohort", statistic, "n_train").fillna(
        0, "n_train"
    )
    return statistic_grid.join(
        run_diagnostic_tests(train, fits, "cohort"), ["cohort", "statistic"], "left"
    )


def compare_training_cohorts(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Fit one model per cohort and score each against the target products' actual sales."""
    panel = inputs.target_panel(spark, data_dir, last=shift_month(origin, horizon))
    rows = build_regression_rows(panel, [origin], horizon)
    members = read_table(spark, data_dir, "training_cohorts").distinct()
    fits = materialize(
        regression.fit_by_group(
            rows.filter("trains").join(members, "product_id"), "cohort"
        )
    )
    models = fits.filter(F.isnotnull("coefs")).select("cohort", "coefs")
    scores = (
        cross_join_scenarios(
            rows.filter("predicts").fillna(0.0, "actual"), models, "product_id"
        )
        .groupBy("cohort")
        .agg(
            F.count("*").alias("n_scored"),
            total_error_rate(prediction() - F.col("actual"), "actual").alias(
                "total_error_rate"
            ),
        )
    )
    return (
        members.select("cohort")
        .distinct()
        .join(fits.select("cohort", "n_train"), "cohort", "left")
        .join(scores, "cohort", "left")
        .fillna(0, ["n_train", "n_scored"])
    )


def backtest_regression(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
    windows: int = VALIDATION_WINDOWS,
) -> DataFrame:
    """Refit the model at each validation cutoff and return its forecasts with the actuals."""
    panel = inputs.target_panel(spark, data_dir, last=origin)
    rows = build_regression_rows(
        panel, validation_cutoffs(origin, horizon, windows), horizon
    )
    fits = regression.fit_by_group(
        _select_training_rows(rows, data_dir, cohort), "cutoff"
    )
    # Small enough to broadcast: at most one row per validation window.
    models = F.broadcast(
        materialize(fits.filter(F.isnotnull("coefs")).select("cutoff", "coefs"))
    )
    prediction_rows = rows.filter("predicts").join(models, "cutoff")
    return prediction_rows.select(
        "cutoff", "product_id", prediction().alias("tn"), "actual"
    )


def _forecast_with_saved_model(
    experiment: Experiment,
    rows: DataFrame,
    data_dir: str,
    origin: int,
    horizon: int,
    cohort: str,
) -> DataFrame:
    tables = ("sell_in", "forecast_targets", "training_cohorts")
    parameters = {
        "origin": origin,
        "horizon": horizon,
        "cohort": cohort,
        "features": FEATURES,
        "inputs": inputs.input_fingerprints(experiment.spark, data_dir, *tables),
    }
    store = ModelStore(experiment.spark, experiment.path("models", "regression"))
    saved_fit, action = store.reuse_or_train(
        parameters,
        lambda: vars(regression.fit_one(_select_training_rows(rows, data_dir, cohort))),
    )
    prediction_rows = regression.with_coefs(rows, LinearFit(**saved_fit)).filter(
        "predicts AND coefs IS NOT NULL"
    )
    return prediction_rows.select(
        "product_id", F.lit(action).alias("action"), prediction().alias("tn")
    )


def reuse_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohorts: Sequence[str] = (COHORT, COHORT, "large"),
) -> DataFrame:
    """Run one forecast per entry in ``cohorts`` using a shared model store, retraining only when the model is stale.

    A saved model is stale if its parameters or input tables have changed. The ``action`` column records
    whether each ``run`` trained a model or reused the saved one.
    """
    experiment = Experiment(spark, output)
    rows = _rows(spark, data_dir, origin, horizon)
    runs = {
        run: _forecast_with_saved_model(
            experiment, rows, data_dir, origin, horizon, cohort
        )
        for run, cohort in enumerate(cohorts, 1)
    }
    return union_with_label("run", runs)
