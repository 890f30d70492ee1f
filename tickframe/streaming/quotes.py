"""Streaming jobs for stored quotes. None uses a watermark, because late quotes must never be dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.times import date_of
from tickframe.operators.daily import daily_moments, merge_moments, stats_from_moments
from tickframe.operators.features import LOOKBACK_ROWS
from tickframe.operators.quotes import quote_order_columns
from tickframe.plans.merge import (
    earliest_changes,
    merge_features,
    merge_signal_history,
    prune_to_lookback,
)
from tickframe.settings import SignalRules, StreamSettings
from tickframe.sources.lake import Lake, Table
from tickframe.sources.tables import BY_DATE, DAILY_STATS, LATEST_QUOTES, compute_bucket
from tickframe.streaming.runner import (
    ensure_bucket_count,
    log_batch,
    start_stream,
    get_stream_folder,
)
from tickframe.workspace import materialize, run_concurrently

_DAILY_MOMENTS = Table(
    get_stream_folder("daily_stats/moments"),
    """symbol string, date date, prices bigint, avg_price double, squares double, min_price double, max_price double,
    total_volume bigint, data_points bigint, batch_id bigint""",
    BY_DATE,
)
_FIRST_QUOTE_DATES = Table(
    get_stream_folder("signals/first_days"),
    "symbol string, first_day date, bucket int",
    ("bucket",),
)


def stream_daily_stats(
    quotes: DataFrame, lake: Lake, stream_settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Incrementally update the daily statistics.

    The query is stateless. Each batch is merged into the stored moments for the affected dates. Each row of moments
    records the last batch ID merged into it, which makes batch replays idempotent.
    """
    key_columns = ["symbol", "date"]

    def upsert_daily_stats(batch: DataFrame, batch_id: int) -> None:
        batch_moments = materialize(
            daily_moments(batch).withColumn("batch_id", lit(batch_id))
        )
        stored_moments = lake.read_partitions_of(_DAILY_MOMENTS, batch_moments)
        is_current_batch = col("batch_id") == batch_id
        unmerged = batch_moments.join(
            stored_moments.where(is_current_batch), key_columns, "left_anti"
        )
        merged = materialize(
            merge_moments(
                stored_moments.unionByName(unmerged),
                F.max("batch_id").alias("batch_id"),
            )
        )
        run_concurrently(
            lake.spark,
            partial(lake.replace_partitions, _DAILY_MOMENTS, merged),
            partial(
                lake.upsert,
                DAILY_STATS,
                stats_from_moments(merged.where(is_current_batch)),
                key_columns,
            ),
        )

    return start_stream(
        quotes, lake, "daily_stats", upsert_daily_stats, stream_settings.interval
    )


def stream_latest_quotes(
    quotes: DataFrame, lake: Lake, stream_settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Maintain the latest quote and quote count for each symbol. State holds one row per symbol."""
    ensure_bucket_count(lake, "latest_quotes", stream_settings.key_buckets)
    quote = struct("quote_id", "quoted_at", "price", "volume", "previous_close")
    latest_quotes = (
        quotes.groupBy("symbol")
        .agg(
            max_by(quote, struct(*quote_order_columns(quotes))).alias("quote"),
            count("*").alias("quotes_seen"),
        )
        .select(
            "symbol",
            "quote.*",
            "quotes_seen",
            compute_bucket(stream_settings.key_buckets, "symbol").alias("bucket"),
        )
    )

    def upsert_latest_quotes(changed_symbols: DataFrame, _: int) -> None:
        lake.upsert(LATEST_QUOTES, changed_symbols, ["symbol"])

    return start_stream(
        latest_quotes,
        lake,
        "latest_quotes",
        upsert_latest_quotes,
        stream_settings.interval,
        "update",
    )


def stream_signals(
    quotes: DataFrame,
    lake: Lake,
    stream_settings: StreamSettings = StreamSettings(),
    rules: SignalRules = SignalRules(),
) -> StreamingQuery:
    """Incrementally update the feature table and the signal history.

    A late quote can fall anywhere in its time series, so the series is stored in a table instead of per-symbol state.
    This also lets multiple tasks process a hot symbol. Each batch reads only the dates in its feature lookback.
    """
    ensure_bucket_count(lake, "signals", stream_settings.key_buckets)

    def update_features_and_signals(batch: DataFrame, batch_id: int) -> None:
        logged_quotes, new_quotes = log_batch(
            lake,
            "signals/quotes",
            batch.withColumn("date", date_of("quoted_at")),
            batch_id,
            "date",
        )
        is_current_batch = col("batch_id") == batch_id
        changes = _upsert_and_join_first_dates(
            lake,
            earliest_changes(new_quotes, is_current_batch),
            stream_settings.key_buckets,
        )
        merge_features(
            lake,
            prune_to_lookback(logged_quotes, changes, LOOKBACK_ROWS),
            is_current_batch,
        )
        merge_signal_history(lake, changes, rules)

    return start_stream(
        quotes, lake, "signals", update_features_and_signals, stream_settings.interval
    )


def _upsert_and_join_first_dates(
    lake: Lake, changes: DataFrame, key_buckets: int
) -> DataFrame:
    """Join each symbol's earliest quote date onto ``changes``, and upsert the dates that are new or changed."""
    changes = changes.withColumn("bucket", compute_bucket(key_buckets, "symbol"))
    stored_dates = lake.read_partitions_of(_FIRST_QUOTE_DATES, changes).selectExpr(
        "symbol", "first_day AS known_day"
    )
    enriched_changes = changes.join(stored_dates, "symbol", "left").withColumn(
        "first_day", least("known_day", date_of("since"))
    )
    enriched_changes = materialize(enriched_changes)
    lake.upsert(
        _FIRST_QUOTE_DATES,
        enriched_changes.where("first_day IS DISTINCT FROM known_day"),
        ["symbol"],
    )
    return enriched_changes.select("symbol", "since", "first_day")
