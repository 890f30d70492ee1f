"""Input table schemas. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

QUOTE_MEASURES = """
    price double, volume bigint, open_price double, high double, low double, previous_close double, net_change double
"""

STOCK_QUOTES = f"""
    quote_id bigint, symbol string, quoted_at timestamp_ntz, {QUOTE_MEASURES},
    writer_version string, processed_at timestamp_ntz
"""
LEGACY_QUOTES = f"quote_id bigint, symbol string, quoted_ns bigint, {QUOTE_MEASURES}, processed_ns bigint"
QUOTE_RESPONSES = """
    response_id bigint, run_id string, symbol string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string
"""
FORUM_LISTINGS = "listing_id bigint, community string, scan_at timestamp_ntz, fetched_at timestamp_ntz, body string"
FORUM_THREADS = """
    fetch_id bigint, community string, post_id string, scan_at timestamp_ntz, fetched_at timestamp_ntz, body string
"""
WATCHLIST = "list_position bigint, symbol string"
IGNORE_LIST = "list_position bigint, ticker string"
LIST_EDITS = "edit_id bigint, list_name string, edited_at timestamp_ntz, ticker string, op string"
STOP_WORDS = "word string"
SIGNAL_SETTINGS = "profile_name string, body string"

SCHEMAS_BY_TABLE = {
    "stock_quotes": STOCK_QUOTES,
    "legacy_quotes": LEGACY_QUOTES,
    "quote_responses": QUOTE_RESPONSES,
    "forum_listings": FORUM_LISTINGS,
    "forum_threads": FORUM_THREADS,
    "watchlist": WATCHLIST,
    "ignore_list": IGNORE_LIST,
    "list_edits": LIST_EDITS,
    "stop_words": STOP_WORDS,
    "signal_settings": SIGNAL_SETTINGS,
}


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return spark.range(0).select().limit(0).to(StructType.fromDDL(ddl))
