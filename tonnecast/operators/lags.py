"""Build lag features and a future label from time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.defaults import HORIZON, LAGS
from tonnecast.operators.panel import PRODUCT_KEY

# The label's name must not share the features' prefix, or selecting by prefix would leak it.
LABEL = "clase"


def lag_names(lags: int = LAGS) -> list[str]:
    return [f"tn_{lag}" for lag in range(lags)]


def with_lags(
    panel: DataFrame,
    horizon: int = HORIZON,
    lags: int = LAGS,
    keys: Sequence[str] = PRODUCT_KEY,
) -> DataFrame:
    """Add the value ``horizon`` rows ahead as the label, and the value k rows back as ``tn_k``.

    Offsets are row-based, so missing months are skipped; on a complete monthly grid, one row is one
    month. All columns share one window, so each series is sorted once.
    """
    window = Window.partitionBy(*keys).orderBy("period")
    features = {
        name: F.lag("tn", lag).over(window) for lag, name in enumerate(lag_names(lags))
    }
    return panel.withColumns({LABEL: F.lead("tn", horizon).over(window), **features})
