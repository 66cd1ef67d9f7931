"""Forecast error metrics and scoring of forecast runs against actual sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.functions.tonnes import clip_non_negative, exact_sum, finite_or_null
from tonnecast.operators.catalog import join_categories
from tonnecast.operators.joins import cross_join_scenarios

# Composite key that identifies a forecast run.
RUN_KEY = ("experiment", "variant")


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def total_error_rate(error: Column, actual: Column | str) -> Column:
    """Divide total absolute error by total actuals. Rows without a forecast count only in the denominator."""
    return F.try_divide(F.sum(F.abs(error)), exact_sum(actual))


def get_target_actuals(monthly_sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's ``actual`` from one month's tonnes per product, or 0 if it had no sales."""
    target_sales = (
        targets.select("product_id")
        .distinct()
        .join(monthly_sales, "product_id", "left")
    )
    return target_sales.select(
        "product_id", F.coalesce("tn", F.lit(0.0)).alias("actual")
    )


def aggregate_run_forecasts(submissions: DataFrame) -> DataFrame:
    """Average the finite forecasts for each run and product; null if there are none."""
    return submissions.groupBy(*RUN_KEY, "product_id").agg(
        F.avg(finite_or_null("tn")).alias("tn")
    )


def score_runs(
    forecasts: DataFrame, actuals: DataFrame, run: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Score each run over all targets.

    ``total_error_rate`` does not penalize missing forecasts; ``strict_error_rate`` treats them as 0.
    Their contribution is derived from the totals over all targets, so they are never enumerated.
    """
    target_totals = actuals.agg(
        F.struct(
            F.count("*").alias("n"),
            exact_sum("actual").alias("tn"),
            exact_sum(F.abs("actual")).alias("gross_tn"),
        )
    )
    error = F.col("tn") - F.col("actual")
    grouped_by_run = forecasts.join(actuals, "product_id", "left").groupBy(*run)
    run_totals = grouped_by_run.agg(
        F.count(error).alias("n_scored"),
        F.sum(F.abs(error)).alias("abs_error_tn"),
        exact_sum(F.when(error.isNotNull(), F.abs("actual"))).alias("covered_tn"),
        rmse(error).alias("rmse"),
    ).fillna(0.0, ["abs_error_tn", "covered_tn"])
    return run_totals.withColumn("market", target_totals.scalar()).selectExpr(
        *run,
        "n_scored",
        "market.n - n_scored AS n_missing",
        "coalesce(market.tn, 0) AS actual_tn",
        "abs_error_tn",
        "try_divide(abs_error_tn, market.tn) AS total_error_rate",
        "try_divide(abs_error_tn + (market.gross_tn - covered_tn), market.tn) AS strict_error_rate",
        "rmse",
    )


def score_by_category(
    forecasts: DataFrame, actuals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute total forecast, total actual and error rate per run and category, for targets with a forecast."""
    categorized = join_categories(
        forecasts.filter(F.isnotnull("tn")).join(actuals, "product_id"), catalog
    )
    return categorized.groupBy(*RUN_KEY, "cat3").agg(
        F.count("*").alias("n_scored"),
        F.sum("tn").alias("forecast_tn"),
        exact_sum("actual").alias("actual_tn"),
        total_error_rate(F.col("tn") - F.col("actual"), "actual").alias(
            "total_error_rate"
        ),
    )


def fill_missing_forecasts(
    submissions: DataFrame, fallback: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return a forecast for every run and target: the submitted value clipped at zero, or the fallback.

    ``source`` is ``submitted``, ``mean``, or ``unresolved`` if neither is available.
    """
    submitted = aggregate_run_forecasts(
        submissions.withColumn("tn", clip_non_negative("tn"))
    )
    fallback_means = fallback.select("product_id", F.col("tn").alias("fallback"))
    target_fallbacks = (
        targets.select("product_id")
        .distinct()
        .join(fallback_means, "product_id", "left")
    )
    run_targets = cross_join_scenarios(
        target_fallbacks, submissions.select(*RUN_KEY).distinct(), "product_id"
    )
    source = F.when(F.isnotnull("tn"), "submitted").when(
        F.isnotnull("fallback"), "mean"
    )
    return run_targets.join(submitted, [*RUN_KEY, "product_id"], "left").select(
        *RUN_KEY,
        "product_id",
        F.coalesce("tn", "fallback").alias("tn"),
        source.otherwise("unresolved").alias("source"),
    )
