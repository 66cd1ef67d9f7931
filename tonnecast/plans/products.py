"""Product analyses: lookups, baskets, seasonality and lifecycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.defaults import ORIGIN
from tonnecast.functions.periods import month_start_date, shift_month
from tonnecast.operators import catalog, lifecycle
from tonnecast.operators.joins import salted_join, union_with_label
from tonnecast.plans import inputs
from tonnecast.session import create_local_dataframe
from tonnecast.sources.experiment import Experiment
from tonnecast.sources.tables import read_table

# Categories whose seasonality the analysts study: mayonnaise and soups.
STUDIED_CATEGORIES = ("Mayonesa", "Sopas")

# Default product IDs for the selection report.
WATCHED_PRODUCTS = (1, 700000, 700001, 700002, 700003)


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def _load_baskets(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None
) -> DataFrame:
    """Return ``ids`` as basket 0, or the analysts' stored baskets if ``ids`` is None."""
    if ids is None:
        return read_table(spark, data_dir, "product_baskets")
    return create_local_dataframe(
        spark,
        [(0, product_id) for product_id in ids],
        "basket_id bigint, product_id bigint",
    )


def find_products(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = STUDIED_CATEGORIES,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return catalog rows matching ``categories`` or ``ids`` (default: basket members), labelled by ``matched_by``."""
    catalog_df = _read_catalog(spark, data_dir)
    category_matches_df = catalog.filter_by_categories(catalog_df, categories)
    id_matches_df = catalog.filter_by_product_ids(
        catalog_df, _load_baskets(spark, data_dir, ids)
    )
    return union_with_label(
        "matched_by", {"category": category_matches_df, "id": id_matches_df}
    )


def product_selection_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    categories: Sequence[str] = STUDIED_CATEGORIES,
    ids: Sequence[int] = WATCHED_PRODUCTS,
) -> DataFrame:
    """Return monthly tonnes for each product in an ad hoc selection, alongside the selection total.

    Each category is a selection, and ``ids`` form one named ``list``. Each selection's catalog rows are
    written to the ``selection_catalog`` table and counted in the report of the same name.
    """
    if ids and "list" in categories:
        raise ValueError("a category named 'list' cannot be selected together with ids")
    experiment = Experiment(spark, output)
    catalog_df = _read_catalog(spark, data_dir)
    category_members_df = catalog.filter_by_categories(catalog_df, categories).select(
        F.col("cat3").alias("selection"), "product_id"
    )
    members_df = category_members_df.union(
        _load_baskets(spark, data_dir, ids).select(F.lit("list"), "product_id")
    ).distinct()
    selection_catalog_df = salted_join(
        catalog_df, members_df, ["product_id"], F.spark_partition_id()
    )
    counts_df = (
        experiment.table("selection_catalog")
        .replace(selection_catalog_df)
        .groupBy("selection")
        .count()
    )
    experiment.report(
        "selection_catalog",
        rows=dict.fromkeys([*categories, "list"], 0) | dict(counts_df.collect()),
    )
    return catalog.build_selection_series(
        inputs.product_panel(spark, data_dir), members_df, catalog_df
    )


def labelled_product_series(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return monthly tonnes per product with catalog labels, optionally filtered to ``ids``."""
    labels_df = catalog.build_product_labels(_read_catalog(spark, data_dir))
    series_df = inputs.product_panel(spark, data_dir).join(
        labels_df, "product_id", "left"
    )
    return (
        series_df
        if ids is None
        else series_df.filter(series_df.product_id.isin(list(ids)))
    )


def basket_member_series(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return monthly tonnes per product in each basket, or in ``ids``, for side-by-side comparison."""
    return catalog.get_basket_member_series(
        inputs.product_panel(spark, data_dir), _load_baskets(spark, data_dir, ids)
    )


def basket_series(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return total monthly tonnes for each basket, or for ``ids`` as a single basket."""
    return catalog.compute_basket_totals(
        inputs.product_panel(spark, data_dir), _load_baskets(spark, data_dir, ids)
    )


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's seasonal profile, its peak and the timing of consumer demand."""
    return catalog.compute_seasonality(
        inputs.product_panel(spark, data_dir), _read_catalog(spark, data_dir)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct customer count per month, per year and overall."""
    return catalog.estimate_distinct_customers(
        inputs.sales(spark, data_dir), _read_catalog(spark, data_dir)
    )


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new product's sales by months since its first sale."""
    return lifecycle.compute_launch_curves(inputs.product_panel(spark, data_dir))


def launch_shape_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical first-year sales profile of a new product in each category."""
    return lifecycle.compute_launch_profiles(
        inputs.product_panel(spark, data_dir), _read_catalog(spark, data_dir)
    )


def cannibalization(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Compare established and new products' sales around launches in the same category."""
    panel_df = inputs.product_panel(spark, data_dir)
    return lifecycle.compute_launch_effects(
        panel_df, _read_catalog(spark, data_dir), months
    )


def discontinued_replacements(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    idle: int = 3,
    months: int = 3,
) -> DataFrame:
    """Return products with no sales for ``idle`` months as of ``origin``, and the launches that replaced them."""
    panel_df = inputs.product_panel(spark, data_dir, last=origin)
    last_sale_cutoff = month_start_date(shift_month(origin, -idle))
    return lifecycle.find_replacements(
        panel_df, _read_catalog(spark, data_dir), last_sale_cutoff, months
    )
