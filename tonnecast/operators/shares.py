"""Totals, market shares and concentration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions.tonnes import (
    DECIMALS,
    exact_sum,
    finite_or_null,
    is_finite,
    percent,
)
from tonnecast.operators.panel import get_top_n
from tonnecast.operators.ranking import rank_largest_first


def sum_tonnes_by(sales: DataFrame, keys: Sequence) -> DataFrame:
    """Sum finite tonnes per key. Rows with a null key form one group."""
    return sales.filter(is_finite("tn")).groupBy(*keys).agg(exact_sum("tn").alias("tn"))


def compute_report_totals(sales: DataFrame, year: int) -> DataFrame:
    """Sum finite tonnes by period and, within ``year``, by customer_id and by product_id.

    ``sales`` is the stored table. Each ``sales_year`` partition is scanned once, and the id columns are read only
    for ``year``. ``by`` names the grouping key, ``n_rows`` counts the rows summed, and ``n_stored`` counts all rows.
    """
    keys = ["period", "customer_id", "product_id"]
    is_report_year = F.col("sales_year") == str(year)
    sales = sales.withColumn("tn", F.when(F.isnotnull("period"), finite_or_null("tn")))
    aggregates = [
        exact_sum("tn").alias("tn"),
        F.count("tn").alias("n_rows"),
        F.count("*").alias("n_stored"),
    ]
    grouping_label = F.coalesce(
        *(F.when(F.grouping(key) == 0, key) for key in keys)
    ).alias("by")
    report_year_df = (
        sales.filter(is_report_year)
        .groupingSets([[key] for key in keys], *keys)
        .agg(grouping_label, *aggregates)
    )
    other_years_df = (
        sales.filter(~is_report_year)
        .groupBy("period")
        .agg(F.lit("period").alias("by"), *aggregates)
    )
    return report_year_df.unionByName(other_years_df, allowMissingColumns=True)


def yearly_totals(monthly_totals: DataFrame) -> DataFrame:
    """Sum tonnes per ``sales_year`` and round to whole tonnes, half away from zero."""
    by_year = monthly_totals.groupBy(F.year("period").alias("sales_year"))
    return by_year.agg(F.round(exact_sum("tn")).alias("tn"))


def with_share(totals: DataFrame) -> DataFrame:
    """Add each row's percentage of the grand total as ``tn_pct``."""
    return totals.withColumn(
        "tn_pct", percent("tn", totals.agg(exact_sum("tn")).scalar())
    )


def _round_totals(totals: DataFrame) -> DataFrame:
    """Round totals to five decimals, the precision used for ranking and detecting ties."""
    return totals.withColumn("tn", F.round("tn", DECIMALS))


def _select_share_columns(ranked_df: DataFrame, key: str) -> DataFrame:
    return ranked_df.select(
        F.col("position").cast("bigint"),
        key,
        "tn",
        percent("tn", "total_tn").alias("tn_pct"),
        percent("reached_tn", "total_tn").alias("cum_pct"),
    )


def pareto_ranking(totals: DataFrame, key: str) -> DataFrame:
    """Rank totals in descending order with their share and cumulative share. Ties get the same cumulative share."""
    return _select_share_columns(rank_largest_first(_round_totals(totals), key), key)


def pareto_top_or_bottom_n(
    totals: DataFrame, key: str, n: int, largest: bool
) -> DataFrame:
    """Return the first or last ``n`` rows of :func:`pareto_ranking` without ranking the remaining rows."""
    totals = _round_totals(totals)
    sort_cols = (
        [F.desc("tn"), F.asc_nulls_last(key)]
        if largest
        else ["tn", F.desc_nulls_first(key)]
    )
    # Aggregate by distinct total so that the cumulative sum includes tied rows beyond the limit.
    distinct_totals = (
        totals.groupBy("tn")
        .agg(exact_sum("tn").alias("mass"))
        .orderBy(sort_cols[0])
        .limit(n)
    )
    distinct_totals = distinct_totals.withColumn(
        "reached_tn", exact_sum("mass", Window.orderBy(sort_cols[0]))
    )
    market_stats = totals.agg(
        F.struct(F.count("*").alias("n_ranked"), exact_sum("tn").alias("total_tn"))
    )
    ranked_df = get_top_n(totals, sort_cols, n).join(distinct_totals, "tn")
    ranked_df = ranked_df.withColumn("market", market_stats.scalar()).select(
        "*", "market.*"
    )
    if not largest:
        ranked_df = ranked_df.withColumns(
            {
                "position": F.expr("n_ranked - position + 1"),
                "reached_tn": F.expr("total_tn - (reached_tn - mass)"),
            }
        )
    return _select_share_columns(ranked_df, key).orderBy("position")


def concentration_metrics(
    totals: DataFrame, key: str, group_cols: Sequence[str], tail_size: int
) -> DataFrame:
    """Compute the member count, total tonnes and concentration of each group.

    ``n_half`` is the minimum number of members that account for half the tonnes, and ``tail_pct`` is the share
    of the ``tail_size`` smallest members.
    """
    ranked_df = rank_largest_first(_round_totals(totals), key, group_cols)
    half_reached = F.round(F.col("running_tn") * 2 - F.col("total_tn"), DECIMALS) >= 0
    in_tail = F.col("position") > F.col("n_ranked") - tail_size
    summary_df = ranked_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_members"),
        F.max("total_tn").alias("total_tn"),
        F.min(F.when(half_reached, F.col("position"))).alias("n_half"),
        exact_sum(F.when(in_tail, F.col("tn"))).alias("tail_tn"),
    )
    has_sales = F.col("total_tn") > 0
    return summary_df.select(
        *group_cols,
        "n_members",
        F.col("total_tn").alias("tn"),
        F.when(has_sales, F.col("n_half")).alias("n_half"),
        F.when(has_sales, percent("tail_tn", "total_tn")).alias("tail_pct"),
    )
