"""Numeric column expressions for quantities in tonnes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Tonnes are recorded to five decimal places.
DECIMALS = 5
_UNITS_PER_TONNE = 10.0**DECIMALS
_MAX_EXACT_TONNES = 2.0**53 / _UNITS_PER_TONNE


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), _to_column(value))


def exact_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return a sum that is independent of row order and partitioning for five-decimal amounts.

    Values are scaled to integer units of 1e-5 tonnes, which add exactly in a double. Equal totals
    therefore compare equal, returns offset sales to exactly zero and model inputs are reproducible.
    Any remainder beyond five decimal places is summed separately, so it is not lost. This is far
    cheaper than using ``DecimalType``.
    """
    value = _to_column(value)
    units = F.when(
        F.abs(value) < _MAX_EXACT_TONNES, F.rint(value * _UNITS_PER_TONNE)
    ).otherwise(0.0)
    units_sum = F.sum(units)
    remainder_sum = F.sum(value - units / _UNITS_PER_TONNE)
    if window is not None:
        units_sum = units_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return units_sum / _UNITS_PER_TONNE + remainder_sum


def exact_mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the mean of the non-null values, using :func:`exact_sum`."""
    count = F.count(value) if window is None else F.count(value).over(window)
    return F.try_divide(exact_sum(value, window), count)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array that contains no nulls, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def clip_non_negative(value: Column | str) -> Column:
    """Replace negative and NaN forecasts with zero. Nulls mark missing forecasts and are preserved."""
    value = _to_column(value)
    return F.when(F.isnan(value) | (value < 0), 0.0).otherwise(value)


def standard_normal(seed: int, *keys: str) -> Column:
    """Return a standard normal sample that depends only on the seed and the row's keys.

    Unlike ``randn``, it is deterministic across repartitioning and task retries. Two hashes provide
    the two uniform samples for the Box-Muller transform.
    """

    def sample_uniform(salt: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *keys), 12)
        return (bits + 0.5) / 2.0**52

    return F.sqrt(F.log(sample_uniform(1)) * -2) * F.cos(sample_uniform(2) * F.pi() * 2)
