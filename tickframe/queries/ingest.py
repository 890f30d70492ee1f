"""Jobs that ingest landed quote API responses and maintain the stored quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.reports import backfill_overview
from tickframe.operators.responses import classify_payloads, ingest_summary
from tickframe.plans import ingest
from tickframe.plans.maintenance import (
    backfill_quotes,
    compact_processed_zone,
    migrate_timestamps,
)
from tickframe.plans.rebuild import rebuild_analytics
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.quotes import read_all_quotes, read_ingested_quotes
from tickframe.sources.tables import (
    BACKFILLED_QUOTES,
    DAILY_STATS,
    ML_FEATURES,
    RAW_QUOTES,
    VOLATILITY_METRICS,
)

CLASSIFIED_RESPONSES_SQL = r"""
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM quote_responses
), texts AS (
    SELECT *, document -> 'Global Quote' AS quote,
        [CASE WHEN list_contains(json_keys(quote), key) THEN trim(quote ->> key, ' ') ELSE '0' END FOR key IN
            ['05. price', '02. open', '03. high', '04. low', '08. previous close', '09. change', '06. volume']] AS text
    FROM documents
), numbers AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN t::DOUBLE END FOR t IN text[:6]] AS number,
        CASE WHEN regexp_full_match(text[7], '[+-]?\d+') THEN TRY_CAST(text[7] AS BIGINT) END AS volume
    FROM texts
)
SELECT response_id, run_id, symbol, fetched_at, landed_at, number[1] AS price, volume, number[2] AS open_price,
    number[3] AS high, number[4] AS low, number[5] AS previous_close, number[6] AS net_change,
    coalesce(quote ->> '10. change percent', '0%') AS change_percent,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_response'
        WHEN list_contains(json_keys(document), 'Error Message') THEN 'api_error'
        WHEN list_contains(json_keys(document), 'Note') THEN 'rate_limit'
        WHEN coalesce(len(json_keys(quote)), 0) = 0 THEN 'no_data'
        WHEN list_count(number) < 6 OR volume IS NULL THEN 'parse_error'
        WHEN number[1] <= 0 THEN 'invalid_price'
        WHEN volume < 0 THEN 'invalid_volume'
        ELSE 'accepted' END AS outcome
FROM numbers
"""

INGESTED_QUOTES_SQL = f"""
SELECT response_id, symbol, fetched_at AS quoted_at, price, volume, open_price, high, low, previous_close, net_change,
    CASE WHEN previous_close = 0 THEN 0 ELSE round((price - previous_close) / previous_close * 100, 4) END
        AS price_change_pct,
    landed_at::DATE AS ingestion_date, hour(landed_at) AS ingestion_hour, dayname(landed_at) AS day_of_week,
    '1.0.0' AS writer_version, landed_at AS processed_at
FROM ({CLASSIFIED_RESPONSES_SQL}) WHERE outcome = 'accepted'
"""


def quote_ingest_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest landed responses as validated, enriched quotes and return the processed zone.

    Also writes the raw zone, quarantines rejected responses and records price anomalies and a summary of each run.
    """
    lake = Lake.open(spark, output_root)
    ingest.ingest_quotes(lake, Inputs(spark, data_dir).responses())
    return read_ingested_quotes(lake)


RESPONSE_OUTCOMES_SQL = (
    f"SELECT response_id, run_id, symbol, outcome FROM ({CLASSIFIED_RESPONSES_SQL})"
)


def response_outcomes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return each response's outcome (accepted or a rejection reason) and quarantine rejected responses."""
    responses = Inputs(spark, data_dir).responses()
    ingest_result = ingest.ingest_quotes(
        Lake.open(spark, output_root), responses, [ingest.write_quarantine]
    )
    return ingest_result.classified.select("response_id", "run_id", "symbol", "outcome")


RAW_RECORDS_SQL = f"""
SELECT response_id, symbol, fetched_at AS quoted_at, price, volume, open_price, high, low, previous_close, net_change,
    change_percent, landed_at::DATE AS date, strftime(landed_at, '%H') AS hour
FROM ({CLASSIFIED_RESPONSES_SQL}) WHERE outcome = 'accepted'
"""


def raw_zone_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write accepted responses to the raw zone as JSON in hourly partitions, then read them back."""
    lake = Lake.open(spark, output_root)
    ingest.write_raw_quotes(
        lake, classify_payloads(Inputs(spark, data_dir).responses())
    )
    return lake.read(RAW_QUOTES).drop("source")


RUN_SUMMARIES_SQL = f"""
WITH symbols AS (
    SELECT run_id, symbol, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
        count(*) FILTER (outcome = 'accepted') AS accepted, last(outcome ORDER BY fetched_at, response_id) AS reason
    FROM ({CLASSIFIED_RESPONSES_SQL}) GROUP BY ALL
)
SELECT run_id, min(first_at) AS started_at, max(last_at) AS ended_at, count(*) AS attempted,
    count(*) FILTER (accepted > 0) AS succeeded, attempted - succeeded AS failed,
    100 * succeeded / attempted AS success_pct,
    coalesce(list(symbol || ' (' || reason || ')' ORDER BY symbol) FILTER (accepted = 0), []) AS failures,
    2 * sum(accepted)::BIGINT AS records_written
FROM symbols GROUP BY run_id
"""


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each polling run: symbols attempted, successes, failures with reasons, and records written."""
    return ingest_summary(classify_payloads(Inputs(spark, data_dir).responses()))


def lineage_manifest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest responses and link each processed quote to its raw record, with the file, format and size of both."""
    lake = Lake.open(spark, output_root)
    ingest.ingest_quotes(lake, Inputs(spark, data_dir).responses(), ingest.ZONE_SINKS)
    return ingest.build_lineage(lake)


MIGRATED_QUOTES_SQL = """
SELECT quote_id, symbol, make_timestamp((quoted_ns - (quoted_ns % 1000 + 1000) % 1000) // 1000) AS quoted_at,
    price, volume, open_price, high, low, previous_close, net_change,
    make_timestamp((processed_ns - (processed_ns % 1000 + 1000) % 1000) // 1000) AS processed_at
FROM legacy_quotes
"""


def timestamp_migration_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rewrite legacy quotes with nanosecond timestamps floored to microseconds so Spark can read them.

    Unreadable files are skipped. The run log lists them and records the converted and failed file counts.
    """
    return migrate_timestamps(
        Lake.open(spark, output_root), Inputs(spark, data_dir).path("legacy_quotes")
    )


def backfill_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    old_files: str,
) -> DataFrame:
    """Backfill a directory of legacy quote files with nanosecond timestamps and rebuild the analytics tables.

    Unreadable files are skipped and listed in the run log. Rerun the job to load them once they are repaired.
    """
    lake = Lake.open(spark, output_root)
    files = backfill_quotes(lake, old_files)
    rebuild_analytics(lake, read_all_quotes(Inputs(spark, data_dir), lake))
    return backfill_overview(
        files,
        *map(
            lake.read, (BACKFILLED_QUOTES, DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS)
        ),
    )


def compaction_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compact the processed zone of the lake at ``data_dir`` into another lake, with a unified schema."""
    return compact_processed_zone(Lake(spark, data_dir), Lake.open(spark, output_root))
