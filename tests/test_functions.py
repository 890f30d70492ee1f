from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.building import frame
from tickframe.functions import labels, numbers, text, times


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type: str, cases: dict) -> None:
        df = frame(spark, [(value,) for value in cases], f"given {data_type}")
        assert dict(df.select("given", column_fn(col("given"))).collect()) == cases

    return check_cases


def test_rounds_half_away_from_zero(check):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        0.375: 0.38,
        0.124: 0.12,
        -0.001: 0.0,
        1e300: 1e300,
        None: None,
    }
    check(lambda value: numbers.round_half_away(value, 2), "double", cases)


def test_stddev_of_constant_values_is_zero_across_partitions(spark):
    df = spark.range(0, 49, 1, 7).select(lit(0.1).alias("price"))
    assert df.agg(numbers.sample_stddev("price")).first()[0] == 0
    assert df.limit(1).agg(numbers.sample_stddev("price")).first()[0] is None


def test_only_finite_decimal_numbers_are_parsed(check):
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "1,204.5", "1f", "0x10", "1\n", "١"]
    )
    check(
        text.parse_decimal,
        "string",
        {" 12.5 ": 12.5, "-.5": -0.5, "+3.": 3.0, "2E-1": 0.2, **invalid_cases},
    )


def test_only_plain_64_bit_integers_are_parsed(check):
    invalid_cases = dict.fromkeys([None, "", "1.0", "1e3", str(2**63)])
    check(
        text.parse_integer,
        "string",
        {" 7 ": 7, "+7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1, **invalid_cases},
    )


def test_clean_ticker_trims_unicode_whitespace_and_uppercases(check):
    check(
        text.clean_ticker,
        "string",
        {" nvda\t": "NVDA", "\u00a0é.b\u2003\n": "É.B", "a b": "A B", " ": ""},
    )


def test_epoch_nanos_are_floored_to_micros_including_before_1970(check):
    epoch = datetime(1970, 1, 1)
    nanos_to_micros = {1999: 1, 0: 0, -1: -1, -1000: -1, -1001: -2}
    check(
        times.from_epoch_nanos,
        "bigint",
        {ns: epoch + timedelta(microseconds=us) for ns, us in nanos_to_micros.items()},
    )


def test_timestamp_in_dst_gap_is_formatted_without_shifting(check):
    check(
        times.compact_time,
        "timestamp_ntz",
        {datetime(2025, 3, 9, 2, 30, 5, 999999): "20250309023005"},
    )


def test_business_day_index_skips_weekends(check):
    days = [
        start + timedelta(offset)
        for start in (date(1969, 12, 24), date(2025, 3, 5))
        for offset in range(14)
    ]
    next_weekday = {
        day: day + timedelta(7 - day.weekday() if day.weekday() > 4 else 0)
        for day in days
    }
    check(
        lambda day: times.from_business_day_index(times.to_business_day_index(day)),
        "date",
        next_weekday,
    )


def test_ma_trend_is_bearish_for_equal_averages_and_null_for_zero(check):
    cases = {
        11.0: "Bullish",
        10.0 + 1e-12: "Bearish",
        9.0: "Bearish",
        0.0: None,
        None: None,
    }
    check(lambda short_ma: labels.ma_trend(short_ma, lit(10.0)), "double", cases)


def test_null_or_zero_volatility_is_high_risk(check):
    cases = {19.9: "Low", 20.0: "Medium", 40.0: "High", 0.0: "High", None: "High"}
    check(lambda volatility: labels.risk_bucket(volatility, 20, 40), "double", cases)
