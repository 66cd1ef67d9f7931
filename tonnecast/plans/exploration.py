"""Exploratory sales analysis: totals, trends and market shares."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import REPORT_YEAR
from tonnecast.functions.periods import date_to_month, year_bounds
from tonnecast.functions.tonnes import is_finite
from tonnecast.operators import shares, trends
from tonnecast.operators.joins import union_with_label
from tonnecast.operators.panel import get_top_n, aggregate_monthly
from tonnecast.plans import inputs
from tonnecast.plans.ingestion import store_sales
from tonnecast.session import materialize
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import read_table


def exploration_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Store the sales, catalog, monthly totals, and the customer and product shares for ``year``.

    Returns the union of the four report sections: ``month``, ``year``, ``customer`` and ``product``.
    """
    experiment = Experiment(spark, output)
    sales = store_sales(experiment, read_table(spark, data_dir, "sell_in"))
    totals = materialize(shares.compute_report_totals(sales, year))

    def select_totals(key: str, *extra_cols: str) -> DataFrame:
        return (
            totals.filter(F.col("by") == key)
            .filter("n_rows > 0")
            .select(key, "tn", *extra_cols)
        )

    tables = experiment.replace_tables(
        catalog=read_table(spark, data_dir, "product_catalog"),
        monthly_totals=select_totals("period", "n_rows"),
        customer_shares=shares.with_share(select_totals("customer_id")),
        product_shares=shares.with_share(select_totals("product_id")),
    )
    monthly = tables["monthly_totals"]
    row_counts = totals.filter("by = 'period'").selectExpr(
        "sum(n_rows) AS used", "sum(n_stored - n_rows) AS unusable"
    )
    experiment.report("sales_rows", **row_counts.fillna(0).first().asDict())

    def build_section(df: DataFrame, item_col: Column) -> DataFrame:
        share = (
            F.col("tn_pct") if "tn_pct" in df.columns else F.lit(None).cast("double")
        )
        return df.select(
            item_col.cast("bigint").alias("item"), "tn", share.alias("tn_pct")
        )

    sections = {
        "month": build_section(monthly, date_to_month("period")),
        "year": build_section(shares.yearly_totals(monthly), F.col("sales_year")),
        "customer": build_section(tables["customer_shares"], F.col("customer_id")),
        "product": build_section(tables["product_shares"], F.col("product_id")),
    }
    return union_with_label("section", sections)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes per month."""
    return aggregate_monthly(inputs.sales(spark, data_dir), []).drop("n_rows")


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals, rounded to whole tonnes, to show the overall sales trend."""
    return shares.yearly_totals(monthly_totals(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tonnes per month with a least-squares trend line."""
    return trends.with_trend_line(monthly_totals(spark, data_dir))


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per product to identify growing and declining products."""
    return trends.fit_linear_trends(
        inputs.product_panel(spark, data_dir), ["product_id"]
    )


def panel_head(spark: SparkSession, data_dir: str, count: int = 13) -> DataFrame:
    """Return the first ``count`` rows of the monthly panel, ordered by product and month."""
    return get_top_n(
        inputs.product_panel(spark, data_dir), ["product_id", "period"], count
    )


def customer_series(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return monthly tonnes per customer, optionally filtered to ``ids``, to track accounts over time."""
    series = aggregate_monthly(inputs.sales(spark, data_dir), ["customer_id"]).drop(
        "n_rows"
    )
    return series if ids is None else series.filter(series.customer_id.isin(list(ids)))


def active_customers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the exact count of distinct customers with sales in ``year``."""
    sales = inputs.sales(spark, data_dir, *year_bounds(year)).filter(is_finite("tn"))
    return sales.agg(F.count_distinct("customer_id").alias("n_customers"))


def _year_totals(spark: SparkSession, data_dir: str, key: str, year: int) -> DataFrame:
    return shares.sum_tonnes_by(
        inputs.sales(spark, data_dir, *year_bounds(year)), [key]
    )


def customer_pareto(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank all customers by tonnes in ``year``, with market share and cumulative share."""
    return shares.pareto_ranking(
        _year_totals(spark, data_dir, "customer_id", year), "customer_id"
    )


def product_pareto(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank all products by tonnes in ``year``, with market share and cumulative share."""
    return shares.pareto_ranking(
        _year_totals(spark, data_dir, "product_id", year), "product_id"
    )


def top_customers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, count: int = 20
) -> DataFrame:
    """Return the top ``count`` customers by tonnes in ``year``, with their shares of the total market."""
    totals = _year_totals(spark, data_dir, "customer_id", year)
    return shares.pareto_top_or_bottom_n(totals, "customer_id", count, largest=True)


def bottom_customers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, count: int = 300
) -> DataFrame:
    """Return the bottom ``count`` customers by tonnes in ``year``.

    The cumulative share still starts from the largest customer overall.
    """
    totals = _year_totals(spark, data_dir, "customer_id", year)
    return shares.pareto_top_or_bottom_n(totals, "customer_id", count, largest=False)


def customer_concentration(
    spark: SparkSession, data_dir: str, tail: int = 300
) -> DataFrame:
    """Compute customer concentration metrics per year.

    Includes the customer count, the fewest customers that account for half of the tonnes, and the share of
    the ``tail`` smallest customers.
    """
    customer_sales = inputs.sales(spark, data_dir).filter(F.isnotnull("customer_id"))
    totals = shares.sum_tonnes_by(
        customer_sales, [F.year("period").alias("sales_year"), "customer_id"]
    )
    yearly_metrics = shares.concentration_metrics(
        totals, "customer_id", ["sales_year"], tail
    )
    return yearly_metrics.withColumnRenamed("n_members", "n_customers")
