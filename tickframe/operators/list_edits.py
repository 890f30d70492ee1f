"""Replay users' add and remove requests against the watchlist and the ignore list.

A ticker is a member if and only if its latest edit was an add. An edit therefore changes the list exactly when its
operation differs from the ticker's previous one, so the replay needs no loop. A promotion is an add at its scan time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickframe.functions.text import clean_ticker
from tickframe.functions.times import descending_time_sort_key
from tickframe.operators.asof import asof_join
from tickframe.operators.lookup import lookup_join
from tickframe.operators.quotes import filter_symbols, filter_priced
from tickframe.operators.ranking import latest_per_group, with_row_number
from tickframe.operators.series import Series

WATCHLIST = "watchlist"
IGNORE_LIST = "ignore"
ADD = "add"
REMOVE = "remove"
MEMBER_KEY = ["list_name", "ticker"]

# Only promotions have a scan position and nulls sort first, so edits precede promotions with the same timestamp.
_EVENT_ORDER = ["edited_at", "scan_position", "edit_id"]


def distinct_entries(symbol_list: DataFrame, column: str = "symbol") -> DataFrame:
    """Deduplicate list entries, keeping the lowest ``list_position`` of each."""
    return symbol_list.groupBy(column).agg(
        F.min("list_position").alias("list_position")
    )


def clean_edits(edits: DataFrame) -> DataFrame:
    """Trim and uppercase tickers, and keep edits with a known list, a known operation and a non-empty ticker."""
    is_known = col("list_name").isin(WATCHLIST, IGNORE_LIST) & col("op").isin(
        ADD, REMOVE
    )
    return edits.withColumn("ticker", clean_ticker(col("ticker"))).where(
        is_known & (col("ticker") != "")
    )


def initial_members(watchlist: DataFrame, ignore_list: DataFrame) -> DataFrame:
    """Return the members of both lists before any edits, without normalizing their tickers."""
    watched = distinct_entries(
        watchlist.withColumnRenamed("symbol", "ticker"), "ticker"
    )
    ignored = distinct_entries(ignore_list, "ticker")
    return watched.withColumn("list_name", lit(WATCHLIST)).union(
        ignored.withColumn("list_name", lit(IGNORE_LIST))
    )


def list_changes(
    members: DataFrame,
    edits: DataFrame | None = None,
    promotions: DataFrame | None = None,
) -> Series:
    """Return the alternating adds and removes per list and ticker. Initial members get an add with a null timestamp.

    ``promotions`` has ``scan_at``, ``ticker``, and the ticker's ``position`` and ``mentions`` in that scan.
    """
    missing = {
        "edit_id": "long",
        "edited_at": "timestamp_ntz",
        "scan_position": "int",
        "mentions": "long",
    }
    events = members.withColumns(
        {
            "op": lit(ADD),
            **{name: lit(None).cast(dtype) for name, dtype in missing.items()},
        }
    )
    if edits is not None:
        events = events.unionByName(
            clean_edits(edits).distinct(), allowMissingColumns=True
        )
    if promotions is not None:
        adds = promotions.groupBy(col("scan_at").alias("edited_at"), "ticker").agg(
            F.min("position").alias("scan_position"),
            F.max("mentions").alias("mentions"),
        )
        adds = adds.withColumns({"list_name": lit(WATCHLIST), "op": lit(ADD)})
        events = events.unionByName(adds, allowMissingColumns=True)
    return (
        Series.of_stored(events, MEMBER_KEY, _EVENT_ORDER)
        .rolling(
            lambda window: {"previous_op": lag("op", 1, REMOVE).over(window)}, before=1
        )
        .where(col("op") != col("previous_op"))
    )


def apply_list_edits(changes: DataFrame) -> DataFrame:
    """Return the final members of each list, numbered in the order they were last added.

    ``source`` is ``start`` for initial members, ``edit`` for user edits, or ``scan`` for promotions, which also
    carry the scan's ``mentions`` count.
    """
    last_change = latest_per_group(
        changes,
        MEMBER_KEY,
        _EVENT_ORDER,
        ["op", *_EVENT_ORDER, "list_position", "mentions"],
    )
    members = with_row_number(
        last_change.where(col("op") == ADD),
        [*_EVENT_ORDER, "list_position"],
        per=["list_name"],
    )
    source = (
        when(isnotnull("scan_position"), "scan")
        .when(isnotnull("edit_id"), "edit")
        .otherwise("start")
    )
    return members.select(
        *MEMBER_KEY,
        "position",
        col("edited_at").alias("added_at"),
        source.alias("source"),
        "mentions"
    )


def drop_ignored_at_scan(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop rows whose ``ticker`` was on the ignore list as of their ``scan_at``. Reads ``counts`` several times."""
    ignore_events = changes.where(col("list_name") == IGNORE_LIST).select(
        "ticker", *_EVENT_ORDER, "op"
    )
    lookup_keys = counts.select("ticker", "scan_at").distinct()
    ignored = asof_join(
        lookup_keys, ignore_events, "ticker", ["scan_at"], _EVENT_ORDER
    ).where(col("op") == ADD)
    return lookup_join(
        counts,
        ignored.select(*lookup_keys.columns),
        lookup_keys.columns,
        ["community"],
        "left_anti",
    )


def audit_log(changes: DataFrame) -> DataFrame:
    """Return the edits that changed a list, each with its user-facing ``action`` label."""
    is_add = col("op") == ADD
    action = when(
        col("list_name") == WATCHLIST, when(is_add, "enabled").otherwise("disabled")
    ).otherwise(when(is_add, "ignored").otherwise("un-ignored"))
    return changes.where(col("edit_id").isNotNull()).select(
        "edit_id", *MEMBER_KEY, action.alias("action"), "edited_at"
    )


def list_change_history(changes: DataFrame) -> DataFrame:
    """Return each list's audit log, numbered from newest to oldest."""
    by_recency = [descending_time_sort_key(col("edited_at")), bitwise_not("edit_id")]
    return with_row_number(
        audit_log(changes), by_recency, per=["list_name"], data_type="long"
    )


def membership_periods(changes: Series) -> DataFrame:
    """Return one row per continuous period of list membership (SCD Type 2).

    ``valid_from`` is null for an initial membership, and ``valid_to`` is null while the period is still open.
    """
    return (
        changes.rolling(
            lambda window: {"valid_to": lead("edited_at").over(window)}, after=1
        )
        .where(col("op") == ADD)
        .numbered("period_no")
        .to_frame()
        .select(
            *MEMBER_KEY,
            col("period_no").cast("int"),
            col("edited_at").alias("valid_from"),
            "valid_to"
        )
    )


def quotes_while_watched(periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the quote count and price return for each watchlist period. Reads ``periods`` several times.

    A symbol's periods never overlap, so a quote can only belong to the latest one that began at or before it.
    """
    watched = (
        periods.where(col("list_name") == WATCHLIST)
        .drop("list_name")
        .withColumnRenamed("ticker", "symbol")
    )
    order_columns = ["quoted_at", "quote_id"]
    prices = filter_symbols(filter_priced(quotes), watched).select(
        "symbol", *order_columns, "price"
    )
    period_stats = (
        asof_join(prices, watched, "symbol", order_columns, ["valid_from", "period_no"])
        .where(col("valid_to").isNull() | (col("quoted_at") < col("valid_to")))
        .groupBy("symbol", "period_no")
        .agg(
            count("*").alias("quote_count"),
            min_by("price", struct(*order_columns)).alias("first_price"),
            max_by("price", struct(*order_columns)).alias("last_price"),
        )
        .withColumn("return_pct", (col("last_price") / col("first_price") - 1) * 100)
    )
    all_periods = watched.join(period_stats, ["symbol", "period_no"], "left").fillna(
        0, ["quote_count"]
    )
    return all_periods.withColumnRenamed("symbol", "ticker")
