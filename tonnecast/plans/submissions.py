"""Validate, impute and score the forecast runs submitted by planners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, ORIGIN, SEASON
from tonnecast.functions.periods import shift_month
from tonnecast.operators import scoring
from tonnecast.operators.naive import baseline_forecast
from tonnecast.operators.quality import check_run_quality
from tonnecast.plans import inputs
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.run_store import FOLDER_COLUMNS, with_run_folders
from tonnecast.sources.tables import read_table

TARGET_MONTH = shift_month(ORIGIN, HORIZON)


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submitted_forecasts")


def _load_actuals(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    monthly_sales = inputs.product_panel(spark, data_dir, month, month)
    return scoring.get_target_actuals(monthly_sales, inputs.targets(spark, data_dir))


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run against the target product list before submission."""
    return check_run_quality(
        _read_submissions(spark, data_dir), inputs.targets(spark, data_dir)
    )


def complete_submissions(
    spark: SparkSession, data_dir: str, output: str | None = None, origin: int = ORIGIN
) -> DataFrame:
    """Write a forecast for every run and target product, imputing missing values with the 12-month mean.

    Output goes to ``completed.csv``, partitioned by run. The ``unresolved`` table counts the remaining nulls per run.
    """
    experiment = Experiment(spark, output)
    trailing_year = inputs.product_panel(
        spark, data_dir, shift_month(origin, 1 - SEASON), origin
    )
    mean_forecast = baseline_forecast(trailing_year, "mean", origin, HORIZON)
    completed = experiment.table("completed").replace(
        scoring.fill_missing_forecasts(
            _read_submissions(spark, data_dir),
            mean_forecast,
            inputs.targets(spark, data_dir),
        )
    )
    partition_cols = list(FOLDER_COLUMNS.values())
    with experiment.replacing("completed.csv") as staging_path:
        writer = (
            with_run_folders(completed)
            .select(*partition_cols, "product_id", "tn")
            .write
        )
        writer.partitionBy(*partition_cols).csv(staging_path, header=True)
    unresolved = completed.groupBy(*scoring.RUN_KEY).agg(
        F.count_if(F.isnull("tn")).alias("n_unresolved")
    )
    experiment.table("unresolved").replace(unresolved)
    return completed


def score_submissions(
    spark: SparkSession, data_dir: str, month: int = TARGET_MONTH
) -> DataFrame:
    """Score each run against the target products' actual sales in ``month``."""
    forecasts = scoring.aggregate_run_forecasts(_read_submissions(spark, data_dir))
    scores = scoring.score_runs(forecasts, _load_actuals(spark, data_dir, month))
    return scores.drop("actual_tn", "abs_error_tn")


def error_by_category(
    spark: SparkSession, data_dir: str, month: int = TARGET_MONTH
) -> DataFrame:
    """Compute each run's error by product category to show where it over- or under-forecasts."""
    forecasts = scoring.aggregate_run_forecasts(_read_submissions(spark, data_dir))
    catalog = read_table(spark, data_dir, "product_catalog")
    return scoring.score_by_category(
        forecasts, _load_actuals(spark, data_dir, month), catalog
    )
