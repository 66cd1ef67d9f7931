"""Maintenance jobs that update stored panels, forecasts and checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, ORIGIN, SEASON
from tonnecast.functions.periods import shift_month
from tonnecast.functions.tonnes import exact_sum
from tonnecast.operators.joins import union_with_label
from tonnecast.operators.panel import aggregate_monthly, apply_overrides, filter_by_keys
from tonnecast.plans import inputs
from tonnecast.session import materialize, new_shared_path
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.progress import ForecastCheckpoint
from tonnecast.sources.run_store import RunStore
from tonnecast.sources.tables import read_table


def monthly_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return total tonnes and sales row counts per product and month."""
    panel_df = aggregate_monthly(inputs.sales(spark, data_dir))
    return Experiment(spark, output).table("monthly_panel").replace(panel_df)


def restrict_panel_in_place(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "target_panel",
) -> DataFrame:
    """Write the panel to a named table, then filter that table in place to the target products.

    Returns the table's size ``before`` and ``after``, and registers the table as the temp view ``name``.
    """
    table = Experiment(spark, output).table(name)
    before_df = table.replace(inputs.product_panel(spark, data_dir))
    after_df = table.replace(
        filter_by_keys(table.read(), inputs.targets(spark, data_dir))
    )
    after_df.createOrReplaceTempView(name)
    metrics = [
        F.count("*").alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        exact_sum("tn").alias("tn"),
    ]
    return union_with_label(
        "stage", {"before": before_df.agg(*metrics), "after": after_df.agg(*metrics)}
    )


def merge_panel_delivery(delivery_df: DataFrame, output: str) -> DataFrame:
    """Upsert restated and new months into the stored panel, creating it on the first delivery.

    ``delivery_df`` must have one row per product and ``period``. Partitions for other months are not rewritten.
    """
    table = Experiment(delivery_df.sparkSession, output).table(
        "delivered_panel", ["period"]
    )
    return table.upsert(materialize(delivery_df), ["product_id", "period"])


def merge_forecast_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = shift_month(ORIGIN, HORIZON - SEASON),
) -> DataFrame:
    """Store the checkpointed forecasts, then override them with actual tonnes for products sold in ``month``.

    ``month`` defaults to one year before the month being forecast.
    """
    table = Experiment(spark, output).table("forecasts")
    base_df = table.replace(
        read_table(spark, data_dir, "forecast_checkpoint").distinct()
    )
    return table.replace(
        apply_overrides(base_df, inputs.product_panel(spark, data_dir, month, month))
    )


def store_runs_by_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = "plan_a",
    variant: str = "plain",
) -> DataFrame:
    """Store all submitted runs, overwrite the given run with the checkpointed forecasts, and return all runs."""
    store = RunStore(spark, Experiment(spark, output).path("runs"))
    store.write_runs(read_table(spark, data_dir, "submitted_forecasts"))
    store.write_run(
        read_table(spark, data_dir, "forecast_checkpoint"), experiment, variant
    )
    return store.read()


def load_checkpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preview a run's pending work in each ``mode`` before allocating a cluster to it.

    The modes are ``resume`` (reuse saved forecasts), ``restart`` (ignore them) and ``absent`` (no checkpoint).
    """
    experiment = Experiment(spark, output)
    checkpoint = ForecastCheckpoint(spark, experiment.path("checkpoint"))
    checkpoint.adopt(read_table(spark, data_dir, "forecast_checkpoint"))
    targets_df = inputs.targets(spark, data_dir)
    work_lists = {
        "resume": checkpoint.work_list(targets_df),
        "restart": checkpoint.work_list(targets_df, restart=True),
        "absent": ForecastCheckpoint(spark, new_shared_path(spark, "unused")).work_list(
            targets_df
        ),
    }
    combined_df = union_with_label("mode", work_lists).select(
        "mode", "product_id", "tn", "pending"
    )
    pending_counts = {
        mode: F.count_if((F.col("mode") == mode) & F.col("pending"))
        for mode in work_lists
    }
    with experiment.measuring("pending", combined_df, **pending_counts) as observed_df:
        return experiment.table("work_lists").replace(observed_df)
