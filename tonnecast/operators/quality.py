"""Data quality checks for sales, series and forecast runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.defaults import LAGS, SEASON
from tonnecast.functions.periods import month_start_date, is_valid_month, month_diff
from tonnecast.functions.tonnes import finite_or_null
from tonnecast.operators.joins import lookup_join
from tonnecast.operators.panel import flag_members
from tonnecast.operators.scoring import RUN_KEY
from tonnecast.session import materialize


def check_sales_quality(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the rows in the raw sales fact table that match each ``check_name``.

    The full table is shuffled only once, aggregated by key, and only one row per product is joined
    to the catalog. Full rows are then compared only for the few duplicate keys.
    """
    row_checks = {
        "all": F.lit(True),
        "null_period": F.isnull("periodo"),
        "null_customer": F.isnull("customer_id"),
        "null_product": F.isnull("product_id"),
        "invalid_period": ~is_valid_month(),
    }
    finite_tn = finite_or_null("tn")
    row_count = F.col("copies")
    key_cols = ["periodo", "customer_id", "product_id"]
    key_counts = sales.groupBy(*key_cols).agg(
        F.count("*").alias("copies"),
        F.count_if(finite_tn.isNull()).alias("unusable_tn"),
        F.count_if(finite_tn < 0).alias("negative_tn"),
    )
    count_exprs = {
        name: F.when(condition, row_count) for name, condition in row_checks.items()
    } | {
        "unusable_tn": F.col("unusable_tn"),
        "negative_tn": F.col("negative_tn"),
        "repeated_key": row_count - 1,
    }
    check_counts = key_counts.groupBy(
        "product_id", F.when(row_count > 1, F.struct(*key_cols)).alias("repeated")
    )
    check_counts = materialize(
        check_counts.agg(
            *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
        )
    )

    duplicate_keys = check_counts.select("repeated").dropna()
    keyed_sales = sales.withColumn("repeated", F.struct(*key_cols))
    # Exact duplicates can only be distinguished by their input partition.
    duplicate_candidates = lookup_join(
        keyed_sales, duplicate_keys, ["repeated"], F.spark_partition_id(), "left_semi"
    )
    duplicate_count = (
        duplicate_candidates.groupBy(*sales.columns)
        .count()
        .agg(F.sum(F.col("count") - 1))
    )

    product_counts = check_counts.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )
    product_counts = flag_members(product_counts, catalog, "listed").withColumn(
        "unknown_product",
        F.when(F.isnotnull("product_id") & ~F.col("listed"), F.col("all")),
    )
    totals = product_counts.agg(
        *[F.sum(name).alias(name) for name in [*count_exprs, "unknown_product"]]
    )
    totals = totals.withColumn("repeated_row", duplicate_count.scalar())
    return totals.unpivot([], totals.columns, "check_name", "n_rows").fillna(0)


def check_run_quality(submissions: DataFrame, targets: DataFrame) -> DataFrame:
    """Count missing, non-target and duplicate products, and unresolved and negative rows, per run."""
    finite_tn = finite_or_null("tn")
    product_counts = submissions.groupBy(*RUN_KEY, "product_id").agg(
        F.count("*").alias("n"),
        F.count_if(finite_tn.isNull()).alias("unresolved"),
        F.count_if(finite_tn < 0).alias("negative"),
    )
    grouped_by_run = flag_members(product_counts, targets, "is_target").groupBy(
        *RUN_KEY
    )
    run_counts = grouped_by_run.agg(
        F.sum("n").alias("n_rows"),
        F.count_if("is_target").alias("n_present"),
        F.count_if(~F.col("is_target")).alias("n_foreign"),
        F.count_if(F.col("n") > 1).alias("n_repeated"),
        F.sum("unresolved").alias("n_unresolved"),
        F.sum("negative").alias("n_negative"),
    )
    n_targets = targets.agg(F.count_distinct("product_id")).scalar()
    return (
        run_counts.withColumn("n_present", n_targets - F.col("n_present"))
        .withColumnRenamed("n_present", "n_absent")
        .withColumn(
            "complete", F.expr("n_absent + n_foreign + n_repeated + n_unresolved = 0")
        )
    )


def compute_history_coverage(
    panel: DataFrame, targets: DataFrame, origin: int
) -> DataFrame:
    """Summarize each target's history through ``origin`` and flag the models it has enough data for."""
    period = F.col("period")
    history_stats = (
        panel.filter(period <= month_start_date(origin))
        .groupBy("product_id")
        .agg(
            F.count("*").cast("int").alias("n_obs"),
            F.count_if(F.year(period) == origin // 100)
            .cast("int")
            .alias("n_this_year"),
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
        )
        .withColumn(
            "n_gaps", month_diff("last_period", "first_period") + 1 - F.col("n_obs")
        )
    )
    coverage = (
        targets.select("product_id")
        .distinct()
        .join(history_stats, "product_id", "left")
    )
    is_current = F.col("last_period").eqNullSafe(month_start_date(origin))
    return coverage.fillna(0, ["n_obs", "n_this_year", "n_gaps"]).withColumns(
        {
            "seasonal_ready": F.col("n_obs") >= 2 * SEASON,
            "regression_ready": is_current & (F.col("n_obs") >= LAGS),
        }
    )
