"""Expressions for parsing numbers and extracting tickers from potentially malformed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    regexp_replace,
    upper,
    when,
)

# Java lookbehinds step back by whole code points only if the pattern contains a supplementary (non-BMP) character.
# U+10400 is already a letter, so including it doesn't change the character class.
WORD_CHARACTER = r"[\p{L}\p{N}_" + "\U00010400]"

# A cashtag is "$" followed by a word of 1 to 5 uppercase letters; a bare ticker is a word of 2 to 5.
# Matching the first uppercase letter before the lookbehind rules out most positions cheaply.
CASHTAG_PATTERN = rf"\$([A-Z]{{1,5}})(?!{WORD_CHARACTER})"
BARE_TICKER_PATTERN = (
    rf"([A-Z](?<!{WORD_CHARACTER}[A-Z])[A-Z]{{1,4}})(?!{WORD_CHARACTER})"
)
_CASHTAG_OR_TICKER_PATTERN = (
    rf"[$A-Z](?<!{WORD_CHARACTER}[A-Z])[A-Z]{{1,5}}(?!{WORD_CHARACTER})"
)

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null. A plain cast would also accept ``NaN`` or ``1f``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def cashtags(text: Column) -> Column:
    """Extract all cashtags from ``text``, without the leading ``$``."""
    return regexp_extract_all(text, lit(CASHTAG_PATTERN))


def extract_bare_tickers(text: Column) -> Column:
    """Extract all candidate tickers from ``text``, whether or not they are prefixed with ``$``."""
    return regexp_extract_all(text, lit(BARE_TICKER_PATTERN))


def without_prose(text: Column) -> Column:
    """Reduce ``text`` to its cashtags and bare tickers, separated by spaces."""
    return array_join(regexp_extract_all(text, lit(_CASHTAG_OR_TICKER_PATTERN), 0), " ")


def clean_ticker(typed: Column) -> Column:
    """Normalize a user-entered ticker by trimming Unicode whitespace and converting it to uppercase."""
    return upper(regexp_replace(typed, _TRIM_PATTERN, ""))
