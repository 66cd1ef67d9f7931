"""Incrementally update panels, forecasts and scores as files arrive in the sales fact table.

Running totals per product and month are kept in Spark's state store. No watermark is set, because rows may
arrive arbitrarily late and the state is bounded by the panel size. Each micro-batch emits the full value of
every changed total rather than a delta, so writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, SEASON
from tonnecast.operators import scoring
from tonnecast.operators.naive import BASELINES, compute_naive_forecasts
from tonnecast.operators.panel import (
    filter_period_range,
    aggregate_monthly,
    filter_by_keys,
)
from tonnecast.plans import inputs
from tonnecast.plans.submissions import TARGET_MONTH
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import read_table, stream_table
from tonnecast.sources.versioned import VersionedTable
from tonnecast.streaming.batches import BUCKETS, bucket_of, process_stream


def _maintain_panel(
    experiment: Experiment,
    name: str,
    totals: DataFrame,
    partition_column: str,
    poll_seconds: int,
    on_update: Callable[
        [VersionedTable, DataFrame], object
    ] = lambda panel, changes: None,
) -> VersionedTable:
    """Upsert a stream of monthly totals into the table ``name``, calling ``on_update`` after each upsert."""
    table = experiment.table(name, [partition_column])
    table.create(totals.schema)

    def upsert_batch(changes: DataFrame, _: int) -> None:
        table.clear_own_superseded()
        table.upsert(changes, sorted({"product_id", "period", partition_column}))
        on_update(table, changes)

    process_stream(totals, experiment, name, upsert_batch, poll_seconds)
    return table


def stream_monthly_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Update the stored product-by-month panel, rewriting only the monthly partitions that changed."""
    totals = aggregate_monthly(
        filter_period_range(stream_table(spark, data_dir, "sell_in", files_per_batch))
    )
    return _maintain_panel(
        Experiment(spark, output), "live_panel", totals, "period", poll_seconds
    ).read()


def _latest_forecasts(panel: DataFrame, horizon: int) -> DataFrame:
    """Compute naive forecasts for each product, using its latest month as the forecast origin."""
    panel_with_cutoff = panel.withColumn(
        "cutoff", F.max("period").over(Window.partitionBy("product_id"))
    )
    forecasts = compute_naive_forecasts(panel_with_cutoff, [horizon]).withColumnRenamed(
        "cutoff", "origin"
    )
    return forecasts.select("product_id", "origin", "period", *BASELINES.values())


def stream_naive_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = HORIZON,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Update the naive forecasts for target products, recomputing only those with new sales.

    The panel is partitioned by month. Each batch rewrites the months it has sales for and reads only the twelve
    months needed to forecast each affected product. Forecasts are hash-partitioned by product into ``buckets``
    buckets. Each combination of horizon and bucket count uses separate tables.
    """
    experiment = Experiment(spark, output)
    name = f"live_forecasts_plus_{horizon}_in_{buckets}"
    table = experiment.table(name, ["bucket"])
    targets = materialize(inputs.targets(spark, data_dir))
    bucket = bucket_of("product_id", buckets)

    def compute_forecasts(panel: DataFrame) -> DataFrame:
        return _latest_forecasts(panel, horizon).withColumn("bucket", bucket)

    def refresh_forecasts(panel: VersionedTable, changes: DataFrame) -> None:
        candidate_origins = (
            filter_by_keys(changes, targets)
            .selectExpr("product_id", "period AS origin")
            .withColumn("bucket", bucket)
        )
        if table.folders():
            candidate_origins = candidate_origins.unionByName(
                filter_by_keys(
                    table.partitions_of(candidate_origins), candidate_origins
                ).select(*candidate_origins.columns)
            )
        origins = materialize(
            candidate_origins.groupBy("product_id").agg(F.max("origin").alias("origin"))
        )
        lookback_periods = F.expr(
            f"explode(sequence(add_months(origin, {1 - SEASON}), origin, INTERVAL 1 MONTH)) AS period"
        )
        history_df = filter_by_keys(
            panel.partitions_of(
                origins.select("origin").distinct().select(lookback_periods)
            ),
            origins,
        )
        table.clear_own_superseded()
        table.upsert(
            materialize(compute_forecasts(history_df)), ["bucket", "product_id"]
        )

    totals = aggregate_monthly(
        filter_period_range(stream_table(spark, data_dir, "sell_in", files_per_batch))
    )
    panel = _maintain_panel(
        experiment, f"{name}_months", totals, "period", poll_seconds, refresh_forecasts
    )
    table.create(compute_forecasts(panel.read()).schema)
    return table.read().drop("bucket")


def stream_submission_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = TARGET_MONTH,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Update each run's total error rate as sales for ``month`` arrive."""
    experiment = Experiment(spark, output)
    table = experiment.table(f"live_scores_{month}")
    targets = materialize(inputs.targets(spark, data_dir))
    forecasts = materialize(
        scoring.aggregate_run_forecasts(
            read_table(spark, data_dir, "submitted_forecasts")
        )
    )

    def refresh_scores(sales_table: VersionedTable, *_) -> DataFrame:
        scores = scoring.score_runs(
            forecasts, scoring.get_target_actuals(sales_table.read(), targets)
        )
        return table.replace(
            scores.select(
                *scoring.RUN_KEY, "actual_tn", "abs_error_tn", "total_error_rate"
            )
        )

    totals = aggregate_monthly(
        filter_period_range(
            stream_table(spark, data_dir, "sell_in", files_per_batch), month, month
        )
    )
    sales_table = _maintain_panel(
        experiment,
        f"live_sales_{month}",
        totals,
        "period",
        poll_seconds,
        refresh_scores,
    )
    return table.read() if table.exists() else refresh_scores(sales_table)
