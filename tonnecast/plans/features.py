"""Feature preparation for the target product series."""

from pyspark.sql import DataFrame, SparkSession

from tonnecast.defaults import HORIZON, NOISE_SIGMA, ORIGIN, SEED
from tonnecast.functions.periods import month_start
from tonnecast.operators.lags import LABEL, lag_names, with_lags
from tonnecast.operators.panel import add_noise, build_monthly_grid
from tonnecast.operators.quality import compute_history_coverage
from tonnecast.plans import inputs


def series_coverage(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN
) -> DataFrame:
    """Return each target product's history coverage and which models it has enough data for."""
    panel = inputs.product_panel(spark, data_dir, last=origin)
    coverage = compute_history_coverage(panel, inputs.targets(spark, data_dir), origin)
    return coverage.withColumnRenamed("n_this_year", f"n_{origin // 100}")


def regular_month_grid(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN
) -> DataFrame:
    """Return each target series on a monthly grid, with unfilled, zero-filled and forward-filled columns."""
    grid = build_monthly_grid(inputs.target_panel(spark, data_dir, last=origin), origin)
    return grid.select("product_id", month_start(), "tn", "tn_zero", "tn_forward")


def _build_lag_matrix(panel: DataFrame, horizon: int) -> DataFrame:
    return with_lags(panel, horizon).select("product_id", "period", LABEL, *lag_names())


def lag_matrix(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Build twelve lag features and the label for each month with sales, using row offsets that skip gaps."""
    return _build_lag_matrix(inputs.target_panel(spark, data_dir, last=origin), horizon)


def calendar_lag_matrix(
    spark: SparkSession, data_dir: str, origin: int = ORIGIN, horizon: int = HORIZON
) -> DataFrame:
    """Build twelve lag features and the label for each calendar month, so that gaps do not shift the offsets."""
    grid = build_monthly_grid(inputs.target_panel(spark, data_dir, last=origin), origin)
    return _build_lag_matrix(grid, horizon)


def noisy_panel(
    spark: SparkSession,
    data_dir: str,
    origin: int = ORIGIN,
    sigma: float = NOISE_SIGMA,
    seed: int = SEED,
) -> DataFrame:
    """Return each target series with a reproducible noisy copy in ``tn_noisy``, for robustness experiments."""
    return add_noise(
        inputs.target_panel(spark, data_dir, last=origin), sigma, seed, into="tn_noisy"
    )
