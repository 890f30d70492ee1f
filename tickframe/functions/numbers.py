"""Arithmetic whose results must not hinge on floating-point noise or on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    signum,
    stddev_samp,
    try_divide,
    when,
)

TOLERANCE = 1e-9
RANKING_DECIMALS = 9


def exceeds(value: Column, bound: Column | float) -> Column:
    """``value > bound``, where values within the tolerance count as equal."""
    return value - bound > TOLERANCE


def at_least(value: Column, bound: Column | float) -> Column:
    """``value >= bound``, where values within the tolerance count as equal."""
    return value - bound >= -TOLERANCE


def percent_change(new: Column, old: Column) -> Column:
    """The signed change from ``old`` to ``new`` in percent, or null if ``old`` is 0."""
    return try_divide(new - old, old) * 100


def round_half_away(value: Column, places: int) -> Column:
    """Round with halves away from zero, without the decimal conversion that ``round`` pays for on every row."""
    scale = 10.0**places
    return signum(value) * _integer_part(F.abs(value) * scale + 0.5) / scale + 0.0


def _integer_part(value: Column) -> Column:
    # ``floor`` yields a long, so it cannot hold the largest doubles. Those have no fraction anyway.
    return when(value < 2.0**52, floor(value).cast("double")).otherwise(value)


def clip(value: Column, bound: float) -> Column:
    """Limit ``value`` to the range from ``-bound`` to ``bound``. Null becomes 0."""
    return least(greatest(coalesce(value, lit(0.0)), lit(-bound)), lit(bound))


def sample_stddev(column: str) -> Column:
    """The sample standard deviation as an aggregate: null below two values and exactly 0 for equal values.

    Merging partial aggregates can leave a residue of about 1e-14 on a constant column, hence the guard.
    """
    deviation = stddev_samp(column)
    return when(F.min(column) == F.max(column), deviation * 0).otherwise(deviation)


def descending_sort_key(measure: Column) -> Column:
    """An ascending sort key that puts the highest measure first and nulls last, ignoring noise."""
    return coalesce(-round_half_away(measure, RANKING_DECIMALS), lit(float("inf")))
