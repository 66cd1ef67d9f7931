"""First-order autoregression for a single series. Use it as a template for custom models."""

import numpy as np

from tonnecast.defaults import HORIZON


def first_order_forecast(values: np.ndarray, horizon: int = HORIZON) -> float:
    """Fit an AR(1) model by least squares and return the forecast ``horizon`` steps ahead."""
    if len(values) < 4:
        raise ValueError(f"needs four values, got {len(values)}")
    lagged, target = values[:-1], values[1:]
    if np.ptp(lagged.round(5)) == 0:
        raise ValueError("all values but the last are equal, so no line is determined")
    deviations = lagged - lagged.mean()
    slope = deviations @ (target - target.mean()) / (deviations @ deviations)
    forecast = values[-1]
    for _ in range(horizon):
        forecast = target.mean() + slope * (forecast - lagged.mean())
    return forecast
