"""Product launches, their effect on established products, and discontinuations.

A product's launch is its first month with sales, unless that is the panel's earliest month, in which
case it may have launched much earlier. Launches are aggregated by category and month before being
joined to other products, which avoids a quadratic self-join within large categories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions.periods import month_diff
from tonnecast.functions.tonnes import exact_sum
from tonnecast.operators.catalog import join_categories, categories
from tonnecast.operators.joins import lookup_join
from tonnecast.session import materialize


def _period_bounds(
    df: DataFrame, start_col: Column | str, end_col: Column | str
) -> Column:
    bounds = F.struct(
        F.min(start_col).alias("earliest"), F.max(end_col).alias("latest")
    )
    return df.agg(bounds).scalar()


def _filter_launched_products(panel: DataFrame) -> DataFrame:
    # Referencing tn lets the span subquery reuse the panel's shuffle, so sales are scanned only once.
    sales_period = F.when(F.isnotnull("tn"), F.col("period"))
    return (
        panel.withColumn(
            "launch_period", F.min("period").over(Window.partitionBy("product_id"))
        )
        .withColumn("span", _period_bounds(panel, sales_period, sales_period))
        .filter("launch_period > span.earliest")
        .withColumn("age", month_diff("period", "launch_period"))
    )


def compute_launch_curves(panel: DataFrame) -> DataFrame:
    """Compute each launched product's monthly and cumulative tonnes by ``age`` (months since launch)."""
    cumulative_window = Window.partitionBy("product_id").orderBy("period")
    return _filter_launched_products(panel).select(
        "product_id",
        "age",
        "launch_period",
        "tn",
        exact_sum("tn", cumulative_window).alias("cum_tn"),
    )


def compute_launch_profiles(
    panel: DataFrame, catalog: DataFrame, months: int = 12
) -> DataFrame:
    """Compute mean launch tonnes by category and age, and each age's share of the category's launch total.

    Includes only launches whose first ``months`` fall within the panel. Missing months count as zero.
    """
    launch_sales = _filter_launched_products(panel).filter(
        (F.col("age") < months)
        & (month_diff("span.latest", "launch_period") >= months - 1)
    )
    profiles = (
        join_categories(launch_sales, catalog)
        .groupBy("cat3", "age")
        .agg(exact_sum("tn").alias("tn"), F.count("*").alias("n_selling"))
        .groupBy("cat3")
        .agg(
            F.min_by("n_selling", "age").alias("n_products"),
            exact_sum("tn").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("age", "tn"))).alias("by_age"),
        )
    )
    return profiles.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    ).selectExpr(
        "cat3",
        "age",
        "n_products",
        "coalesce(by_age[age], 0) / n_products AS mean_tn",
        "try_divide(coalesce(by_age[age], 0), total) AS year_share",
    )


def _get_product_lifespans(
    panel: DataFrame, catalog: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the first and last sales month per product and category. Uncategorized products have a null category."""
    lifespans = panel.groupBy("product_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        *extra_aggs,
    )
    lifespans = materialize(lifespans)
    uncategorized = lifespans.join(
        categories(catalog).select("product_id").distinct(), "product_id", "left_anti"
    )
    lifespans = materialize(
        join_categories(lifespans, catalog).unionByName(
            uncategorized, allowMissingColumns=True
        )
    )
    return lifespans.withColumn(
        "span", _period_bounds(lifespans, "first_period", "last_period")
    )


def _get_launches(lifespans: DataFrame) -> DataFrame:
    launched = lifespans.filter("cat3 IS NOT NULL AND first_period > span.earliest")
    return launched.withColumnRenamed("first_period", "launch_period")


def _tonnes_near_launch(offsets: range) -> Column:
    terms = (
        f"coalesce(by_month[add_months(launch_period, {offset})], 0)"
        for offset in offsets
    )
    return F.expr(" + ".join(terms))


def compute_launch_effects(
    panel: DataFrame, catalog: DataFrame, months: int = 3
) -> DataFrame:
    """Compute established products' mean monthly tonnes before and after each launch month in their category.

    The "before" window is the ``months`` preceding the launch, in which the product must have sales.
    The "after" window starts with the launch month. Both must fall within the panel. The results are
    descriptive and do not establish causality.
    """
    before, after = range(-months, 0), range(months)
    by_month = F.map_from_entries(F.collect_list(F.struct("period", "tn"))).alias(
        "by_month"
    )
    lifespans = _get_product_lifespans(panel, catalog, by_month)
    entrants = (
        _get_launches(lifespans)
        .filter(F.add_months("launch_period", before[0]) >= F.col("span.earliest"))
        .filter(F.add_months("launch_period", after[-1]) <= F.col("span.latest"))
        .groupBy("cat3", "launch_period")
        .agg(
            F.count("*").alias("n_entrants"),
            (F.sum(_tonnes_near_launch(after)) / months).alias("entrant_tn"),
        )
    )
    categorized = lifespans.filter(F.isnotnull("cat3")).select(
        "cat3", "product_id", "by_month"
    )
    pre_launch_sales = F.coalesce(
        *[F.col("by_month")[F.add_months("launch_period", k)] for k in before]
    )
    return (
        lookup_join(categorized, entrants, ["cat3"], "product_id")
        .filter(pre_launch_sales.isNotNull())
        .select(
            "cat3",
            "launch_period",
            "product_id",
            (_tonnes_near_launch(before) / months).alias("tn_before"),
            (_tonnes_near_launch(after) / months).alias("tn_after"),
            "n_entrants",
            "entrant_tn",
        )
    )


def find_replacements(
    panel: DataFrame, catalog: DataFrame, discontinued_by, months: int = 3
) -> DataFrame:
    """Find the most likely replacement for each product last sold on or before the date ``discontinued_by``.

    The replacement is the other product in a shared category that launched closest to the last sale,
    within ``months`` before or after it. Ties are broken by lowest product ID.
    """
    lifespans = _get_product_lifespans(panel, catalog)
    # Keep the two lowest IDs per category and month, since the lowest may be the discontinued product itself.
    # Spark applies a filter on row_number in every task, before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("cat3", "launch_period").orderBy("product_id")
    )
    candidates = (
        _get_launches(lifespans)
        .withColumn("place", rank)
        .filter("place <= 2")
        .withColumn("gap_months", F.explode(F.sequence(F.lit(-months), F.lit(months))))
        .selectExpr(
            "cat3",
            "add_months(launch_period, -gap_months) AS last_period",
            "struct(abs(gap_months) AS distance, product_id AS replacement_id, launch_period,"
            " gap_months) AS contender",
        )
    )
    discontinued = lifespans.filter(F.col("last_period") <= discontinued_by)
    # Exclude null categories from the join: they cannot match and would all be shuffled to one task.
    categorized = discontinued.filter(F.isnotnull("cat3")).select(
        "cat3", "last_period", "product_id"
    )
    uncategorized = discontinued.filter(F.isnull("cat3")).select(
        "last_period", "product_id"
    )
    return (
        lookup_join(
            categorized, candidates, ["cat3", "last_period"], "product_id", "left"
        )
        .unionByName(uncategorized, allowMissingColumns=True)
        .groupBy("product_id", "last_period")
        .agg(
            F.expr(
                "min(contender) FILTER (WHERE contender.replacement_id <> product_id) AS best"
            )
        )
        .select("product_id", "last_period", "best.*")
        .drop("distance")
    )
