"""The monthly panel: one row per series and month with sales, and the input to every analysis.

Sales are aggregated before any other processing. Partial aggregation reduces even a skewed product
with a third of all rows to one row per month and task. After that, a series has at most one row per
calendar month, which makes per-series windows and arrays safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.defaults import SEED
from tonnecast.functions.periods import (
    month_start_date,
    is_valid_month,
    month_to_date,
    month_diff,
)
from tonnecast.functions.tonnes import exact_sum, is_finite, standard_normal

PRODUCT_KEY = ("product_id",)


def filter_period_range(
    df: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Keep valid months from ``first`` through ``last`` and convert ``periodo`` to a ``period`` date.

    The range filter uses the raw integer column so that it is pushed down to the Parquet scan.
    """
    periodo = F.col("periodo")
    predicate = is_valid_month()
    if first is not None:
        predicate &= periodo >= first
    if last is not None:
        predicate &= periodo <= last
    converted = df.filter(predicate).withColumn("periodo", month_to_date())
    return converted.withColumnRenamed("periodo", "period")


def aggregate_monthly(
    sales: DataFrame, keys: Sequence[str] = PRODUCT_KEY, value_col: str = "tn"
) -> DataFrame:
    """Sum the finite values per series and month into ``tn``, with the row count in ``n_rows``.

    Rows with a null key are dropped; duplicates and returns are included. Months without sales
    produce no row. Also supports streaming DataFrames.
    """
    valid_sales = sales.filter(is_finite(value_col))
    for key in keys:
        valid_sales = valid_sales.filter(F.isnotnull(key))
    return valid_sales.groupBy(*keys, "period").agg(
        exact_sum(value_col).alias("tn"), F.count("*").alias("n_rows")
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``. Duplicate keys in ``keys_df`` do not duplicate rows."""
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def flag_members(
    df: DataFrame, members: DataFrame, flag_col: str, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``members``."""
    flagged_keys = members.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return df.join(flagged_keys, list(keys), "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def apply_overrides(
    base: DataFrame, overrides: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Replace ``tn`` with non-null values from ``overrides``, flagging those rows in ``updated``.

    ``overrides`` must have one row per key. Keys that are not in ``base`` are ignored.
    """
    joined = base.join(
        overrides.select(*keys, F.col("tn").alias("preferred")), list(keys), "left"
    )
    return joined.withColumns(
        {"tn": F.coalesce("preferred", "tn"), "updated": F.isnotnull("preferred")}
    ).drop("preferred")


def get_top_n(df: DataFrame, order: Sequence, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based rank in ``position``.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(n).select(position, "*")


def build_monthly_grid(
    panel: DataFrame, origin: int, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Expand each series to one row per month, from its first month through ``origin``.

    Missing months are null in ``tn``, zero-filled in ``tn_zero`` and forward-filled in ``tn_forward``.
    Each row is exploded to fill the gap up to the next one, which avoids joining a calendar table.
    """
    end = F.lit(month_start_date(origin))
    next_period = F.lead("period").over(Window.partitionBy(*keys).orderBy("period"))
    spans = panel.filter(F.col("period") <= end).withColumn(
        "following", F.coalesce(next_period, F.add_months(end, 1))
    )
    offsets = F.explode(F.sequence(F.lit(0), month_diff("following", "period") - 1))
    observed_tn = F.when(F.col("offset") == 0, F.col("tn"))
    return spans.withColumn("offset", offsets).select(
        *keys,
        F.add_months("period", "offset").alias("period"),
        observed_tn.alias("tn"),
        observed_tn.otherwise(0.0).alias("tn_zero"),
        F.col("tn").alias("tn_forward"),
    )


def collect_histories(panel: DataFrame, keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Collect each series' values into a ``history`` array ordered by month.

    Missing months are omitted. Apply :func:`build_monthly_grid` first to keep them as nulls.
    """
    months = F.sort_array(F.collect_list(F.struct("period", "tn")))
    return panel.groupBy(*keys).agg(months["tn"].alias("history"))


def explode_cutoffs(df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Replicate the rows for each month in a short list of YYYYMM cutoffs, added as the date column ``cutoff``."""
    dates = [month_start_date(month) for month in cutoffs]
    return df.withColumn(
        "cutoff", F.explode(F.lit(dates)) if len(dates) > 1 else F.lit(dates[0])
    )


def add_noise(
    panel: DataFrame,
    sigma: float,
    seed: int = SEED,
    keys: Sequence[str] = PRODUCT_KEY,
    into: str = "tn",
) -> DataFrame:
    """Multiply each value by log-normal noise ``exp(sigma * z)``, with z deterministic per seed, series and month."""
    if sigma < 0:
        raise ValueError(f"sigma must not be negative, got {sigma}")
    factor = F.exp(standard_normal(seed, *keys, "period") * sigma) if sigma else 1.0
    return panel.withColumn(into, F.col("tn") * factor)


def collect_calendar_histories(
    panel: DataFrame, cutoffs: Sequence[int], keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Collect each series' history through each ``cutoff``, with nulls for missing months.

    Cutoffs before a series' first month produce no row.
    """
    max_cutoff = max(cutoffs)
    histories = explode_cutoffs(
        collect_histories(build_monthly_grid(panel, max_cutoff, keys), keys), cutoffs
    )
    length = F.size("history") - month_diff(
        F.lit(month_start_date(max_cutoff)), "cutoff"
    )
    return histories.filter(length > 0).withColumn(
        "history", F.slice("history", 1, length)
    )
