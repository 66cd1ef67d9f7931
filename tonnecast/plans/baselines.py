"""Naive baseline forecasts: last value, twelve-month mean, and same month of the previous year."""

from pyspark.sql import DataFrame, SparkSession

from tonnecast.defaults import HORIZON, ORIGIN, SEASON
from tonnecast.functions.periods import shift_month
from tonnecast.operators.joins import salted_join
from tonnecast.operators.naive import (
    BASELINES,
    baseline_forecast,
    compute_naive_forecasts,
)
from tonnecast.operators.panel import (
    explode_cutoffs,
    filter_period_range,
    aggregate_monthly,
)
from tonnecast.plans import inputs
from tonnecast.plans.ingestion import parse_sales_files, parse_target_files
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment


def naive_last_value_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write ``naive_last.csv``: each target's tonnes in the origin month, if it sold then."""
    experiment = Experiment(spark, output)
    with inputs.audited_target_panel(experiment, data_dir, origin) as panel:
        forecast = baseline_forecast(panel, "last", origin, horizon)
        return experiment.write_forecast(forecast, "naive_last")


def naive_mean_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write ``naive_mean.csv``: each target product's trailing twelve-month mean, excluding months without sales."""
    experiment = Experiment(spark, output)
    with inputs.audited_target_panel(experiment, data_dir, origin) as panel:
        forecast = baseline_forecast(panel, "mean", origin, horizon)
        return experiment.write_forecast(forecast, "naive_mean")


def naive_same_month_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write ``naive_same_month.csv``: tonnes from one year before the forecast month, falling back to the mean."""
    experiment = Experiment(spark, output)
    with inputs.audited_target_panel(experiment, data_dir, origin) as panel:
        forecast = baseline_forecast(panel, "same_month", origin, horizon)
        return experiment.publish(forecast, "naive_same_month")


def files_to_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
) -> DataFrame:
    """Parse the raw sales and target text files and write ``naive_same_month.csv`` in one run."""
    experiment = Experiment(spark, output)
    sales = parse_sales_files(spark, data_dir, experiment.folder)
    targets = parse_target_files(spark, data_dir, experiment.folder)
    with inputs.audited(
        experiment, aggregate_monthly(filter_period_range(sales, last=origin)), targets
    ) as panel:
        forecast = baseline_forecast(panel, "same_month", origin, horizon)
        return experiment.write_forecast(forecast, "naive_same_month")


def forecast_seasonal_naive(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each month as the target product's value a year earlier, falling back to its latest value."""
    panel = explode_cutoffs(inputs.target_panel(spark, data_dir, last=origin), [origin])
    return compute_naive_forecasts(panel, range(1, horizon + 1)).selectExpr(
        "product_id",
        "period",
        "tn_seasonal AS tn",
        "IF(in_season, 'season', 'last') AS source",
    )


def forecast_customer_products(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Compute the three naive forecasts for each customer and target product pair."""
    keys = ["customer_id", "product_id"]
    sales = inputs.sales(spark, data_dir, shift_month(origin, 1 - SEASON), origin)
    forecasts = compute_naive_forecasts(
        explode_cutoffs(aggregate_monthly(sales, keys), [origin]), [horizon], keys
    )
    pair_forecasts = materialize(forecasts.select(*keys, *BASELINES.values()))
    # Salt the join: a product that nearly every customer buys is still a skewed key at this grain.
    filtered = salted_join(
        pair_forecasts,
        inputs.targets(spark, data_dir),
        ["product_id"],
        "customer_id",
        "left_semi",
    )
    return filtered.select(*pair_forecasts.columns)
