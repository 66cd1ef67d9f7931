"""Seasonal naive forecast, with uncertainty estimated from each series' in-sample errors."""

import numpy as np

from tonnecast.defaults import SEASON
from tonnecast.models.components import counts, estimate_error_std, compute_scales


def seasonal_naive(batch: np.ndarray, horizon: int) -> dict:
    """Return each step's ``forecast`` and the standard deviation of its in-sample errors (``spread``).

    The forecast is last year's value for the same month, falling back to the latest observation.
    """
    scales = compute_scales(batch)
    months = np.arange(len(batch))[:, None]
    forward_filled = np.take_along_axis(
        batch, np.maximum.accumulate(np.where(np.isfinite(batch), months, 0)), axis=0
    )
    previous_year = np.pad(batch, ((SEASON, 0), (0, 0)), constant_values=np.nan)
    forecasts, forecast_stds = [], []
    for step in range(1, horizon + 1):
        seasonal_values = previous_year[(step - 1) % SEASON + 1 :][: len(batch)]
        rolling_forecasts = np.where(
            np.isfinite(seasonal_values), seasonal_values, forward_filled
        )
        errors = (batch[step:] - rolling_forecasts[:-step]) / scales
        forecasts.append(rolling_forecasts[-1])
        forecast_stds.append(
            estimate_error_std(np.nansum(errors**2, axis=0), counts(errors)) * scales
        )
    return {"forecast": np.transpose(forecasts), "spread": np.transpose(forecast_stds)}
