"""Access to the three analytics tables for reports, either read from a lake or computed from quotes on demand.

Symbol and date filters are pushed down: stored tables prune partitions, and computed tables process fewer quotes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from tickframe.functions.times import date_of, start_of_day
from tickframe.operators.daily import daily_stats, daily_volatility
from tickframe.operators.features import feature_series, newest_features
from tickframe.operators.quotes import (
    filter_symbols,
    quote_series,
    with_lookback,
    join_symbol_attributes,
)
from tickframe.operators.series import Series
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.tables import DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS


class DateRange(NamedTuple):
    """An inclusive date range. The range is empty when its bounds are ``None``, as they are for an empty table."""

    first: date | None
    last: date | None

    def start(self) -> Column:
        return start_of_day(lit(self.first).cast("date"))

    def end(self) -> Column:
        return start_of_day(date_add(lit(self.last).cast("date"), 1))

    def hold_date(self) -> Column:
        return col("date").between(lit(self.first), lit(self.last))


class Analytics(Protocol):
    def of_symbols(self, symbols: DataFrame | str) -> Analytics:
        """Filter the tables to a single symbol or to the symbols in a DataFrame."""

    def all_days(self) -> DateRange:
        """Return the range from the earliest to the latest quote date."""

    def latest_day(self) -> DateRange:
        """Return the latest quote date as a single-day range."""
        latest_date = self.all_days().last
        return DateRange(latest_date, latest_date)

    def latest_days(self, min_rows: int) -> DateRange:
        """Return a trailing date range with at least ``min_rows`` rows of daily statistics, or else the full range."""
        full_range = self.all_days()
        date_range = DateRange(full_range.last, full_range.last)
        while (
            date_range != full_range and self.daily_stats(date_range).count() < min_rows
        ):
            span = min(
                (date_range.last - date_range.first) * 4 + timedelta(days=3),
                full_range.last - full_range.first,
            )
            date_range = DateRange(date_range.last - span, date_range.last)
        return date_range

    def daily_stats(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the daily statistics."""

    def volatility(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the daily volatility metrics without the rank column."""

    def features(self) -> DataFrame:
        """Return the feature rows."""

    def newest_volatility(self) -> DataFrame:
        """Return volatility rows. Only the latest row for each symbol is guaranteed to be complete."""

    def newest_features(self, count: int) -> DataFrame:
        """Return at least the latest ``count`` feature rows for each symbol, with at least the trend columns."""

    def feature_series(self) -> Series:
        """Return the feature rows as a ``Series`` for window calculations."""


@dataclass(frozen=True)
class ComputedAnalytics(Analytics):
    quotes: DataFrame

    def of_symbols(self, symbols: DataFrame | str) -> Analytics:
        return ComputedAnalytics(_filter_by_symbols(self.quotes, symbols))

    def all_days(self) -> DateRange:
        return DateRange(
            *self.quotes.agg(
                F.min("quoted_at").cast("date"), F.max("quoted_at").cast("date")
            ).first()
        )

    def daily_stats(self, date_range: DateRange | None = None) -> DataFrame:
        if date_range is None:
            return daily_stats(self.quotes)
        return daily_stats(
            self._until(date_range).where(col("quoted_at") >= date_range.start())
        )

    def volatility(self, date_range: DateRange | None = None) -> DataFrame:
        if date_range is None:
            return daily_volatility(quote_series(self.quotes))
        return daily_volatility(
            with_lookback(self._until(date_range), date_range.start(), 1)
        ).where(date_range.hold_date())

    def features(self) -> DataFrame:
        return self.feature_series().to_frame()

    def newest_volatility(self) -> DataFrame:
        latest_dates = self.quotes.groupBy("symbol").agg(
            F.max(date_of("quoted_at")).alias("last_day")
        )
        return daily_volatility(
            with_lookback(
                join_symbol_attributes(self.quotes, latest_dates),
                start_of_day(col("last_day")),
                1,
            )
        )

    def newest_features(self, count: int) -> DataFrame:
        return newest_features(self.quotes, count)

    def feature_series(self) -> Series:
        return feature_series(self.quotes)

    def _until(self, date_range: DateRange) -> DataFrame:
        return self.quotes.where(col("quoted_at") < date_range.end())


@dataclass(frozen=True)
class StoredAnalytics(Analytics):
    lake: Lake
    symbols: DataFrame | str | None = None

    def of_symbols(self, symbols: DataFrame | str) -> Analytics:
        return replace(self, symbols=symbols)

    def all_days(self) -> DateRange:
        return DateRange(*self.daily_stats().agg(F.min("date"), F.max("date")).first())

    def daily_stats(self, date_range: DateRange | None = None) -> DataFrame:
        return self._narrowed(self.lake.read(DAILY_STATS), date_range)

    def volatility(self, date_range: DateRange | None = None) -> DataFrame:
        return self._narrowed(self.lake.read(VOLATILITY_METRICS), date_range).drop(
            "volatility_rank"
        )

    def features(self) -> DataFrame:
        return self._narrowed(self.lake.read(ML_FEATURES), None)

    def newest_volatility(self) -> DataFrame:
        return self.volatility()

    def newest_features(self, count: int) -> DataFrame:
        return self.features()

    def feature_series(self) -> Series:
        return quote_series(self.features())

    def _narrowed(self, df: DataFrame, date_range: DateRange | None) -> DataFrame:
        df = df if date_range is None else df.where(date_range.hold_date())
        return df if self.symbols is None else _filter_by_symbols(df, self.symbols)


def open_analytics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> Analytics:
    """Read the analytics tables from ``lake_root`` if given, otherwise compute them from the quotes in ``data_dir``."""
    return (
        StoredAnalytics(Lake(spark, lake_root))
        if lake_root
        else ComputedAnalytics(Inputs(spark, data_dir).quotes())
    )


def _filter_by_symbols(df: DataFrame, symbols: DataFrame | str) -> DataFrame:
    return (
        df.where(col("symbol") == symbols)
        if isinstance(symbols, str)
        else filter_symbols(df, symbols)
    )
