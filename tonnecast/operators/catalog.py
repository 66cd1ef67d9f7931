"""Product catalog lookups and aggregations by category and analyst-defined basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions.periods import date_to_month
from tonnecast.functions.tonnes import DECIMALS, exact_mean, exact_sum, is_finite
from tonnecast.operators.joins import lookup_join, salted_join

# Months between a delivery leaving the plant and its sale to a consumer.
SELL_OUT_LAG = 2

# 2**13 registers give distinct counts a standard error of about 1.2%.
SKETCH_BITS = 13


def categories(catalog: DataFrame) -> DataFrame:
    """Return the distinct product and category (``cat3``) pairs, excluding null categories."""
    return catalog.filter(F.isnotnull("cat3")).select("product_id", "cat3").distinct()


def join_categories(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join rows to their product's categories. Expects few rows, but any number of categories, per product."""
    return salted_join(categories(catalog), df, ["product_id"], "cat3")


def filter_by_categories(catalog: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the catalog rows whose category exactly matches one of ``categories``."""
    return catalog.filter(F.col("cat3").isin(list(categories)))


def filter_by_product_ids(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalog rows for the given products, preserving duplicates."""
    product_ids = products.select("product_id").distinct()
    # Salt by partition ID, since duplicate rows differ only in their input partition.
    return salted_join(
        catalog, product_ids, ["product_id"], F.spark_partition_id(), "left_semi"
    )


def build_product_labels(catalog: DataFrame) -> DataFrame:
    """Concatenate all catalog columns into a label, keeping the lexicographically smallest per product."""
    label = F.concat_ws(", ", *[F.col(name).cast("string") for name in catalog.columns])
    return catalog.groupBy("product_id").agg(F.min(label).alias("label"))


def get_basket_member_series(panel: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each product's full series once for every basket that contains it."""
    members = baskets.select("basket_id", "product_id").distinct()
    joined = salted_join(members, panel, ["product_id"], "basket_id")
    return joined.select("basket_id", "product_id", "period", "tn")


def compute_basket_totals(panel: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return total tonnes and the number of products with sales per basket and month."""
    by_month = get_basket_member_series(panel, baskets).groupBy("basket_id", "period")
    return by_month.agg(exact_sum("tn").alias("tn"), F.count("*").alias("n_products"))


def build_selection_series(
    panel: DataFrame, members: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the series of each ``selection``'s distinct members, with descriptions and monthly selection totals."""
    descriptions = catalog.groupBy("product_id").agg(
        F.min("descripcion").alias("descripcion")
    )
    series = panel.join(members.join(descriptions, "product_id", "left"), "product_id")
    # Small enough to broadcast: one row per month and caller-specified selection.
    totals = F.broadcast(
        series.groupBy("selection", "period").agg(exact_sum("tn").alias("selection_tn"))
    )
    with_totals = series.join(totals, ["selection", "period"])
    return with_totals.select(
        "selection", "product_id", "period", "descripcion", "tn", "selection_tn"
    )


def compute_seasonality(
    panel: DataFrame, catalog: DataFrame, sell_out_lag: int = SELL_OUT_LAG
) -> DataFrame:
    """Compute mean tonnes, seasonal index, peak flag and consumer month per category and calendar month."""
    monthly = join_categories(panel, catalog).groupBy("cat3", "period")
    profile = (
        monthly.agg(exact_sum("tn").alias("tn"))
        .groupBy("cat3", F.month("period").alias("calendar_month"))
        .agg(
            F.count("*").cast("int").alias("n_years"), exact_mean("tn").alias("mean_tn")
        )
    )
    category_window = Window.partitionBy("cat3")
    rounded_mean = F.round("mean_tn", DECIMALS)
    return profile.withColumns(
        {
            "season_index": F.try_divide(
                "mean_tn", exact_mean("mean_tn", category_window)
            ),
            "is_peak": rounded_mean == F.max(rounded_mean).over(category_window),
            "consumer_month": F.pmod(
                F.col("calendar_month") + (sell_out_lag - 1), F.lit(12)
            )
            + 1,
        }
    )


def estimate_distinct_customers(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each category's distinct customers per ``span``: a month, a year, or ``all``.

    Categories are joined first, so one HyperLogLog sketch per category and month pre-aggregates
    many rows before the shuffle. The coarser spans merge the monthly sketches.
    """
    valid_sales = sales.filter(is_finite("tn") & F.isnotnull("customer_id")).select(
        "product_id", "period", "customer_id"
    )
    monthly = lookup_join(
        valid_sales, categories(catalog), ["product_id"], "customer_id"
    ).groupBy("cat3", "period")
    month = date_to_month("period").cast("string")
    year = F.year("period").cast("string")
    spans = F.array(month, year, F.lit("all"))
    return (
        monthly.agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
        .withColumn("span", F.explode(spans))
        .groupBy("cat3", "span")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n_customers"))
    )
