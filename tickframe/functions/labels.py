"""Trend and risk labels used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tickframe.functions.numbers import exceeds


def ma_trend(short_ma: Column, long_ma: Column) -> Column:
    """Return ``Bullish`` if ``short_ma`` exceeds ``long_ma``, else ``Bearish``; null if either is 0 or null."""
    trend = when(exceeds(short_ma, long_ma), "Bullish").otherwise("Bearish")
    return when((short_ma != 0) & (long_ma != 0), trend)


def risk_bucket(
    volatility: Column, low_threshold: float, high_threshold: float
) -> Column:
    """Classify volatility as ``Low`` below ``low_threshold``, ``Medium`` below ``high_threshold``, else ``High``.

    Null and 0 mean that volatility could not be measured, so they are classified as ``High``.
    """
    return (
        when(volatility == 0, "High")
        .when(volatility < low_threshold, "Low")
        .when(volatility < high_threshold, "Medium")
        .otherwise("High")
    )
