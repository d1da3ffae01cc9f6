"""Measure helpers: NaN handling, whole-number KPIs and the signed delta label."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_measured(c) -> Column:
    """True when a value is present and not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def whole_units(c) -> Column:
    """Truncate toward zero to a whole number; NULL and NaN give NULL."""
    return nan_to_null(c).try_cast("bigint")


def delta_label(c) -> Column:
    """``+13.0``, ``-10.0``, ``+0.0``, or ``N/A`` for a missing delta."""
    x = _col(c)
    return F.when(x.isNotNull(), F.format_string("%+.1f", x)).otherwise(F.lit("N/A"))


def forecast_error(actual, forecast) -> Column:
    """Actual minus forecast; NULL when either is NULL or NaN."""
    return nan_to_null(actual) - nan_to_null(forecast)


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL; other values pass."""
    x = _col(c)
    return F.when(F.abs(x) < float("inf"), x)
