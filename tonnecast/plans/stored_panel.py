"""Pre-aggregate sales into a monthly panel table that all forecast jobs can reuse.

Scanning the sales dominates the cost of a job. The panel is much smaller, and is bucketed by product and sorted by
month, so computing lags, collecting histories and joining to the targets do not shuffle it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import COHORT, HORIZON, ORIGIN
from tonnecast.functions.periods import (
    MIN_MONTH,
    MAX_MONTH,
    date_to_month,
    month_start_date,
    shift_month,
)
from tonnecast.plans import baselines, inputs, regression
from tonnecast.session import get_shared_folder, run_concurrently
from tonnecast.sources import files
from tonnecast.sources.catalog import (
    BucketSpec,
    register_table,
    read_bucket_spec,
    save_table,
    get_table_location,
    unique_name,
)
from tonnecast.sources.experiment import Experiment


@contextmanager
def passing_panel(
    experiment: Experiment, data_dir: str, last: int
) -> Iterator[inputs.WithPanel]:
    """Yield an input source backed by a temporary table of the target panel through ``last``.

    The table is dropped on exit. If ``data_dir`` already has a stored panel, it is yielded unchanged.
    """
    if isinstance(data_dir, inputs.WithPanel):
        yield data_dir
        return
    spark = experiment.spark
    name = unique_name("passing_panel")
    folder = files.create_scratch_folder(spark, get_shared_folder(spark))
    save_table(
        inputs.target_panel(spark, data_dir, last=last),
        name,
        folder,
        BucketSpec(["product_id"], ["period"]),
    )
    try:
        yield inputs.WithPanel(data_dir, name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def store_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "monthly_panel",
    replace: bool = False,
    buckets: int = 0,
    through: int = MAX_MONTH,
) -> DataFrame:
    """Save monthly tonnes per product as the catalog table ``name``, for use by jobs and SQL in this session.

    Months after ``through`` are excluded. The table location is recorded in ``reports/stored_panel.json`` so that
    other applications can use it.
    """
    experiment = Experiment(spark, output)
    bucket_spec = BucketSpec(["product_id"], ["period"], buckets)
    rows = inputs.product_panel(spark, data_dir, last=through)
    panel = save_table(rows, name, experiment.path("tables"), bucket_spec, replace)
    experiment.report(
        "stored_panel", table=name, folder=get_table_location(spark, name)
    )
    return panel


def refresh_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    open_months: int = 2,
    through: int = MAX_MONTH,
) -> DataFrame:
    """Incrementally refresh the panel stored in ``output``.

    Reads only the sales for the panel's latest ``open_months`` months, which may still be restated, and newer months
    up to ``through``. These months are fully overwritten, so deleted sales are removed too; other months are unchanged.
    The table keeps its name and bucketing but is written to a new location, so an interrupted run leaves it intact.
    """
    if output is None:
        raise ValueError("give as output the folder in which the panel was stored")
    if open_months < 0:
        raise ValueError(f"open_months must not be negative, got {open_months}")
    experiment = Experiment(spark, output)
    sales_dir = str(data_dir)
    report = experiment.read_report("stored_panel")
    name, folder = report["table"], report["folder"]
    if spark.catalog.tableExists(name) and not _is_table_in_experiment(
        experiment, name
    ):
        raise ValueError(
            f"the table {name} is not the panel that was stored in {output}"
        )
    existing_panel = register_table(spark, name, folder, replace=True)
    latest_month = existing_panel.agg(date_to_month(F.max("period"))).first()[0]
    start_month = (
        MIN_MONTH
        if latest_month is None
        else shift_month(min(latest_month, through), 1 - open_months)
    )
    unchanged = existing_panel.filter(
        ~F.col("period").between(
            month_start_date(start_month), month_start_date(through)
        )
    )
    rows = unchanged.unionByName(
        inputs.product_panel(spark, sales_dir, start_month, through)
    )
    panel = save_table(
        rows,
        name,
        experiment.path("tables"),
        read_bucket_spec(spark, folder),
        replace=True,
    )
    experiment.report(
        "stored_panel",
        table=name,
        folder=get_table_location(spark, name),
        summed_from=start_month,
    )
    return panel


def _is_table_in_experiment(experiment: Experiment, name: str) -> bool:
    spark = experiment.spark
    tables_dir = files.qualify_path(spark, experiment.path("tables"))
    is_external = spark.catalog.getTable(name).tableType == "EXTERNAL"
    return is_external and files.qualify_path(
        spark, get_table_location(spark, name)
    ).startswith(f"{tables_dir}/")


def refreshed_panel_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    open_months: int = 2,
) -> DataFrame:
    """Store the panel through ``origin`` under a unique table name, then refresh it with later sales."""
    folder = Experiment(spark, output).folder
    store_panel(spark, data_dir, folder, unique_name("monthly_panel"), through=origin)
    return refresh_panel(spark, data_dir, folder, open_months)


def stored_panel_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: int = ORIGIN,
    horizon: int = HORIZON,
    cohort: str = COHORT,
    name: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Store the panel, run the naive and regression jobs on it, and return one forecast column per method.

    Each job writes to its own subfolder of ``output``. If ``name`` is omitted, a unique table name is generated.
    """
    root_experiment, name = Experiment(spark, output), name or unique_name(
        "monthly_panel"
    )
    store_panel(spark, data_dir, root_experiment.folder, name, replace)
    jobs = {
        "last": (baselines.naive_last_value_job, "naive_last"),
        "mean": (baselines.naive_mean_job, "naive_mean"),
        "same_month": (baselines.naive_same_month_job, "naive_same_month"),
        "regression": (
            partial(regression.lag_regression_job, cohort=cohort),
            "regression",
        ),
    }

    def run_forecast(method: str) -> DataFrame:
        (job, file_name), job_experiment = jobs[method], Experiment(
            spark, root_experiment.path(method)
        )
        job(
            spark,
            inputs.WithPanel(data_dir, name),
            job_experiment.folder,
            origin,
            horizon,
        )
        return job_experiment.read_forecast(file_name).withColumnRenamed(
            "tn", f"tn_{method}"
        )

    forecasts = dict(
        zip(
            jobs,
            run_concurrently(spark, [partial(run_forecast, method) for method in jobs]),
        )
    )
    # Left join onto the mean forecast, which covers every product that the other methods forecast.
    mean_forecast = forecasts.pop("mean")
    joined = reduce(
        lambda acc, df: acc.join(df, "product_id", "left"),
        forecasts.values(),
        mean_forecast,
    )
    return joined.select("product_id", *(f"tn_{method}" for method in jobs))
