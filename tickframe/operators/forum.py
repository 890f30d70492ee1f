"""Parse raw forum pages into posts, comments, messages and ticker mentions.

Pages overlap and are refetched, so a scan can contain several versions of a post or thread. Each version is a
struct whose leading fields order it by recency, so deduplicating to the latest version is a ``max`` aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from tickframe.functions.evaluation import evaluate_once
from tickframe.functions.text import extract_bare_tickers, cashtags, without_prose
from tickframe.functions.times import from_epoch_seconds, hours
from tickframe.operators.json_bodies import with_json
from tickframe.operators.ranking import latest_per_group
from tickframe.settings import ScanSettings

POSTS_PER_PAGE = 100
COMMENTS_PER_POST = 20

POST_KEY = ["community", "post_id"]
SCANNED_POST_KEY = ["scan_at", *POST_KEY]

_LISTING_ENTRIES_SCHEMA = "array<struct<data: struct<id: string, created_utc: double, title: string, selftext: string>>>"
_THREAD_PAGES_SCHEMA = (
    "array<struct<data: struct<children: array<struct<data: struct<body: string>>>>>>"
)

TextPreprocessor = Callable[[Column], Column]


def whole_text(text: Column) -> Column:
    return text


def _text_or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _parse_post_versions(
    listings: DataFrame, build_content: Callable[[Column, Column], Column]
) -> DataFrame:
    data = col("entry.data")
    created_at = from_epoch_seconds(data.created_utc)
    post = struct(
        "fetched_at",
        "listing_id",
        (-col("place")).alias("earliness"),
        created_at.alias("created_at"),
        build_content(_text_or_empty(data.title), _text_or_empty(data.selftext)).alias(
            "content"
        ),
    )
    return (
        with_json(listings, "entries", ".data.children", _LISTING_ENTRIES_SCHEMA)
        .select(
            "*",
            posexplode(F.slice("entries", 1, POSTS_PER_PAGE)).alias("place", "entry"),
        )
        .where(data.id.isNotNull() & created_at.isNotNull())
        .select("scan_at", "community", data.id.alias("post_id"), post.alias("post"))
    )


def _parse_thread_versions(
    threads: DataFrame, preprocess: TextPreprocessor
) -> DataFrame:
    entries = F.slice(get("pages", 1).data.children, 1, COMMENTS_PER_POST)
    comments = transform(
        entries, lambda entry: preprocess(_text_or_empty(entry.data.body))
    )
    thread = struct("fetched_at", "fetch_id", comments.alias("comments"))
    return (
        with_json(threads, "pages", "", _THREAD_PAGES_SCHEMA)
        .withColumn("pages", evaluate_once(col("pages")))
        .where(col("pages").isNotNull())
        .select(*SCANNED_POST_KEY, thread.alias("thread"))
    )


def _is_recent(lookback_hours: int) -> Column:
    return col("post.created_at") >= col("scan_at") - hours(lookback_hours)


def parse_posts(
    listings: DataFrame, lookback_hours: int = ScanSettings.lookback_hours
) -> DataFrame:
    """Return the latest version of each post per scan, flagging whether it is within the scan's lookback window."""
    versions = _parse_post_versions(
        listings,
        lambda title, body: struct(title.alias("title"), body.alias("selftext")),
    )
    return (
        versions.groupBy(*SCANNED_POST_KEY)
        .agg(F.max("post").alias("post"))
        .select(
            *SCANNED_POST_KEY,
            "post.created_at",
            "post.content.*",
            _is_recent(lookback_hours).alias("in_window")
        )
    )


def parse_comments(threads: DataFrame) -> DataFrame:
    """Return the first top-level comments of each post, from the scan's latest parseable fetch of its thread."""
    return (
        _parse_thread_versions(threads, whole_text)
        .groupBy(*SCANNED_POST_KEY)
        .agg(F.max("thread").alias("thread"))
        .select(
            *SCANNED_POST_KEY, posexplode("thread.comments").alias("position", "text")
        )
        .withColumn("position", col("position") + 1)
    )


def filter_communities(
    pages: DataFrame, communities: Sequence[str] | None
) -> DataFrame:
    """Filter pages to the given communities, or return all pages if ``communities`` is ``None``."""
    return (
        pages
        if communities is None
        else pages.where(col("community").isin(*communities))
    )


def parse_versions(
    listings: DataFrame,
    threads: DataFrame,
    preprocess: TextPreprocessor = without_prose,
) -> DataFrame:
    """Return one row per ``post`` on a listing page and per parseable ``thread``, from batch or streaming input.

    ``preprocess`` is applied to all text first. The default keeps only candidate tickers to avoid shuffling full text.
    """
    posts = _parse_post_versions(
        listings, lambda title, body: preprocess(concat_ws(" ", title, body))
    )
    return posts.unionByName(
        _parse_thread_versions(threads, preprocess), allowMissingColumns=True
    )


def recent_posts(
    versions: DataFrame, lookback_hours: int = ScanSettings.lookback_hours
) -> DataFrame:
    """Return one row per scan and post within the lookback window. ``messages`` holds the post, then its comments.

    A single aggregation selects and pairs the latest post and thread versions. Threads without a post are dropped.
    """
    messages = concat(array("post.content"), coalesce("thread.comments", array()))
    return (
        versions.groupBy(*SCANNED_POST_KEY)
        .agg(F.max("post").alias("post"), F.max("thread").alias("thread"))
        .where(_is_recent(lookback_hours))
        .select(*SCANNED_POST_KEY, "post.created_at", messages.alias("messages"))
    )


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """Deduplicate posts across scans, keeping the most recently scanned version of each."""
    return latest_per_group(
        posts, POST_KEY, ["scan_at"], ["scan_at", "created_at", "messages"]
    )


def forum_messages(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per message, with the post at ``position`` 0. Comments inherit its ``created_at``."""
    messages = posts.select("*", posexplode("messages").alias("position", "text"))
    return messages.select(*SCANNED_POST_KEY, "position", "created_at", "text")


def extract_mentions(messages: DataFrame, excluded_words: DataFrame) -> DataFrame:
    """Return one row per mention in ``text``, with ``ticker``, ``is_cashtag`` and the message's other columns.

    Every cashtag counts as a mention. A bare ticker counts once per message, unless it is also a cashtag there.
    """
    tickers = concat(
        "tagged", array_except(extract_bare_tickers(col("text")), "tagged")
    )
    mentions = (
        messages.where(col("text") != "")
        .withColumn("tagged", cashtags(col("text")))
        .select("*", posexplode(tickers).alias("place", "ticker"))
        .withColumn("is_cashtag", col("place") < size("tagged"))
        .drop("text", "place", "tagged")
    )
    return drop_ignored(mentions, excluded_words)


def drop_ignored(mentions: DataFrame, excluded_words: DataFrame) -> DataFrame:
    """Remove stop words and ignored tickers, even when they appear as cashtags."""
    return mentions.join(excluded_words, "ticker", "left_anti")


def count_message_mentions(mentions: DataFrame) -> DataFrame:
    """Count mentions per message and ticker."""
    return mentions.groupBy(*SCANNED_POST_KEY, "position", "ticker").agg(
        count_if("is_cashtag").alias("cashtags"), count("*").alias("mentions")
    )


def post_mentions(posts: DataFrame, excluded_words: DataFrame) -> DataFrame:
    """Count mentions per post and ticker, including those in the post's comments."""
    mentions = extract_mentions(forum_messages(posts), excluded_words)
    return mentions.groupBy(*POST_KEY, "ticker", "scan_at", "created_at").agg(
        count("*").alias("mentions"),
        count_if("is_cashtag").alias("cashtags"),
        # A post has at most 21 messages, so a bitmask gives the distinct count without a second aggregation.
        expr("bigint(bit_count(bit_or(shiftleft(1L, position))))").alias("messages"),
    )


def scan_counts(
    pages: DataFrame, posts: DataFrame, excluded_words: DataFrame
) -> DataFrame:
    """Count pages, posts, comments, mentions and tickers per scan and community with any page, parseable or not."""
    keys = ["scan_at", "community"]
    page_counts = pages.groupBy(*keys).agg(count_distinct("listing_id").alias("pages"))
    post_counts = posts.groupBy(*keys).agg(
        count("*").alias("posts"), F.sum(size("messages") - 1).alias("comments")
    )
    mention_counts = (
        extract_mentions(forum_messages(posts), excluded_words)
        .groupBy(*keys)
        .agg(count("*").alias("mentions"), count_distinct("ticker").alias("tickers"))
    )
    return (
        page_counts.join(post_counts, keys, "left")
        .join(mention_counts, keys, "left")
        .fillna(0)
    )
