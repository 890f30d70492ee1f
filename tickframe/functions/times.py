"""Timezone-naive date and timestamp arithmetic, independent of the session and system time zones."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    datediff,
    floor,
    least,
    lit,
    make_dt_interval,
    pmod,
    regexp_replace,
    rint,
    substring_index,
    timestamp_add,
    weekday,
)

_EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def time_literal(moment: datetime | date) -> Column:
    return lit(moment.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    return make_dt_interval(hours=lit(count))


def date_of(column: str) -> Column:
    return col(column).cast("date")


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of ``day``. Filtering timestamps against it allows Parquet row group pruning."""
    return day.cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp with microsecond precision, or null if out of range."""
    return _from_epoch_micros(rint(seconds * 1e6).try_cast("long"))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, flooring to the microsecond even for values before 1970."""
    truncated_micros = call_function("div", nanos, lit(1000))
    return _from_epoch_micros(truncated_micros - (nanos % 1000 < 0).cast("long"))


def _from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, time_literal(_EPOCH))


def descending_time_sort_key(moment: Column) -> Column:
    """Return an ascending sort key that puts the latest timestamp first."""
    return time_literal(_EPOCH) - moment


def compact_time(moment: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``. Avoids ``date_format``, which applies the session time zone."""
    return regexp_replace(substring_index(moment.cast("string"), ".", 1), r"\D", "")


def is_weekday(day: Column) -> Column:
    return weekday(day) < 5


def to_business_day_index(day: Column) -> Column:
    """Map business days (Monday to Friday) to consecutive indices. Weekends get the following Monday's index."""
    return floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7) * 5 + least(
        weekday(day), lit(5)
    )


def from_business_day_index(index: Column) -> Column:
    """Convert a business day index to a date. Inverse of ``to_business_day_index``."""
    return date_add(
        lit(_REFERENCE_MONDAY), (floor(index / 5) * 7 + pmod(index, 5)).cast("int")
    )
