"""Least-squares linear trends for monthly series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.functions.tonnes import DECIMALS


def fit_linear_trends(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regress tonnes on days since the Unix epoch, returning ``slope``, ``intercept`` and ``r2`` per series.

    All three are null for a single-month series. A constant series has slope 0 and a null ``r2``, as it has
    no variance to explain.
    """
    epoch_day = F.unix_date("period")
    fits_df = panel.groupBy(*keys).agg(
        F.count("tn").cast("int").alias("n_months"),
        (F.round(F.min("tn"), DECIMALS) == F.round(F.max("tn"), DECIMALS)).alias(
            "flat"
        ),
        F.avg("tn").alias("level"),
        F.regr_slope("tn", epoch_day).alias("slope"),
        F.regr_intercept("tn", epoch_day).alias("intercept"),
        F.regr_r2("tn", epoch_day).alias("r2"),
    )
    return fits_df.selectExpr(
        *keys,
        "n_months",
        "CASE WHEN NOT flat THEN slope WHEN n_months > 1 THEN 0 END AS slope",
        "CASE WHEN NOT flat THEN intercept WHEN n_months > 1 THEN level END AS intercept",
        "CASE WHEN NOT flat THEN r2 END AS r2",
    )


def with_trend_line(series: DataFrame) -> DataFrame:
    """Return a single series with the ``fitted`` values and parameters of its linear trend."""
    trend_df = fit_linear_trends(series, []).select(
        F.struct("slope", "intercept", "r2")
    )
    return series.withColumn("line", trend_df.scalar()).selectExpr(
        "period",
        "tn",
        "line.intercept + line.slope * unix_date(period) AS fitted",
        "line.*",
    )
