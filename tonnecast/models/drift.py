"""The drift forecasting method. Use it as a template for custom models callable from SQL."""

import numpy as np


def drift_forecast(values: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate the line through the first and last values by ``horizon`` steps."""
    if len(values) < 2:
        raise ValueError(f"a line needs two values, got {len(values)}")
    return values[-1] + np.arange(1, horizon + 1) * (values[-1] - values[0]) / (
        len(values) - 1
    )
