"""Queries that extract posts, comments, messages and ticker mentions from landed forum pages."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import forum
from tickframe.plans.forum import merge_post_mentions
from tickframe.settings import ScanSettings
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.sources.scans import Scans
from tickframe.sources.tables import POST_MENTIONS

POSTS_SQL = """
WITH pages AS (
    SELECT *, (CASE WHEN json_valid(body) THEN json_extract(body, '$.data.children[*]') END)[:100] AS entries
    FROM forum_listings
), entries AS (
    SELECT scan_at, community, fetched_at, listing_id, unnest(entries) -> 'data' AS post,
        generate_subscripts(entries, 1) AS place
    FROM pages
)
SELECT scan_at, community, post ->> 'id' AS post_id,
    make_timestamp(round((post ->> 'created_utc')::DOUBLE * 1e6)::BIGINT) AS created_at,
    coalesce(post ->> 'title', '') AS title, coalesce(post ->> 'selftext', '') AS selftext,
    created_at >= scan_at - INTERVAL 24 HOUR AS in_window
FROM entries WHERE post_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scan_at, community, post_id ORDER BY fetched_at DESC, listing_id DESC, place
) = 1
"""


def scan_posts(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: int = ScanSettings.lookback_hours,
) -> DataFrame:
    """Flatten the listing pages into each scan's posts and flag those within the lookback window."""
    return forum.parse_posts(Inputs(spark, data_dir).listings(), lookback_hours)


COMMENTS_SQL = """
WITH threads AS (
    SELECT *, json_extract(body, '$[1].data.children[*]')[:20] AS entries FROM (
        FROM forum_threads WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
        QUALIFY row_number() OVER (PARTITION BY scan_at, community, post_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
)
SELECT scan_at, community, post_id, generate_subscripts(entries, 1)::INT AS position,
    unnest([coalesce(entry ->> '$.data.body', '') FOR entry IN entries]) AS text
FROM threads
"""


def scan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the thread pages into the first 20 top-level comments per post and scan."""
    return forum.parse_comments(Inputs(spark, data_dir).threads())


MESSAGES_SQL = f"""
WITH posts AS (FROM ({POSTS_SQL}) WHERE in_window)
SELECT scan_at, community, post_id, 0 AS position, created_at, title || ' ' || selftext AS text FROM posts
UNION ALL SELECT scan_at, community, post_id, position, created_at, text
FROM posts JOIN ({COMMENTS_SQL}) USING (scan_at, community, post_id)
"""


def scan_messages(
    spark: SparkSession, data_dir: str, scan: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return each scan's messages: the posts within its lookback window and their comments."""
    return forum.forum_messages(
        Scans.of(Inputs(spark, data_dir), scan).posts_with_text()
    )


TICKER_WORDS_SQL = rf"""
WITH tokens AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '\$?[\p{{L}}\p{{N}}_]+')) AS token FROM ({MESSAGES_SQL})
)
SELECT scan_at, community, post_id, position, ltrim(token, '$') AS ticker,
    count(*) FILTER (token LIKE '$%') AS cashtags, greatest(cashtags, 1) AS mentions
FROM tokens
WHERE regexp_full_match(token, '\$[A-Z]{{1,5}}|[A-Z]{{2,5}}')
    AND ltrim(token, '$') NOT IN (SELECT word FROM stop_words)
GROUP BY scan_at, community, post_id, position, ticker
"""
MESSAGE_MENTIONS_SQL = (
    f"FROM ({TICKER_WORDS_SQL}) WHERE ticker NOT IN (SELECT ticker FROM ignore_list)"
)


def scan_mentions(
    spark: SparkSession, data_dir: str, scan: ScanSettings = ScanSettings()
) -> DataFrame:
    """Count the ticker mentions in each scanned message, excluding stop words and ignored tickers."""
    return forum.count_message_mentions(
        Scans.of(Inputs(spark, data_dir), scan).mentions()
    )


POST_MENTIONS_SQL = f"""
WITH posts AS MATERIALIZED ({POSTS_SQL}), found AS MATERIALIZED ({MESSAGE_MENTIONS_SQL})
SELECT community, post_id, ticker, scan_at, created_at, sum(mentions)::BIGINT AS mentions,
    sum(cashtags)::BIGINT AS cashtags, count(*) AS messages
FROM (FROM posts WHERE in_window QUALIFY scan_at = max(scan_at) OVER (PARTITION BY community, post_id))
JOIN found USING (scan_at, community, post_id) GROUP BY ALL
"""


def post_mentions(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Merge overlapping scans into the stored mentions table, deduplicating posts across scans."""
    lake = Lake.open(spark, output_root)
    merge_post_mentions(
        lake, Scans.steered_by(Lists(Inputs(spark, data_dir), lake), scan)
    )
    return lake.read(POST_MENTIONS).drop("date")
