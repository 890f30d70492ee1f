"""Parse landed quote service responses into validated, enriched quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    dayofmonth,
    format_string,
    greatest,
    isnan,
    isnull,
    lit,
    lpad,
    map_contains_key,
    map_keys,
    max_by,
    month,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    year,
)

from tickframe.functions.text import parse_decimal, parse_integer
from tickframe.functions.times import compact_time, date_of
from tickframe.operators.json_bodies import with_json
from tickframe.operators.quotes import change_from_close

ACCEPTED = "accepted"
WRITER_VERSION = "1.0.0"
SOURCE_FEED = "global-quote"

# JSON keys in the response body.
ERROR_KEY = "Error Message"
RATE_LIMIT_KEY = "Note"
QUOTE_KEY = "Global Quote"
MEASURE_KEYS = {
    "open_price": "02. open",
    "high": "03. high",
    "low": "04. low",
    "price": "05. price",
    "volume": "06. volume",
    "previous_close": "08. previous close",
    "net_change": "09. change",
}
CHANGE_PERCENT_KEY = "10. change percent"


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Parse the measures from each ``body``, setting ``payload_error`` to the reason if it has no usable quote.

    Missing measures default to 0 and unparseable ones are null. Symbol and time come from the request, never the body.
    """
    document = col("_document")
    quote = col("_quote")
    raw_values = {
        name: when(array_contains("_keys", key), quote[key]).otherwise("0")
        for name, key in MEASURE_KEYS.items()
    }
    measures = {
        name: (parse_integer if name == "volume" else parse_decimal)(col(name))
        for name in raw_values
    }
    # Check the variant type, because casting the JSON number 1000.0 to a string drops its decimal point.
    volume = try_variant_get(
        document[QUOTE_KEY], f"$['{MEASURE_KEYS['volume']}']", "variant"
    )
    raw_values["volume"] = when(
        schema_of_variant(volume).startswith("DECIMAL"), None
    ).otherwise(raw_values["volume"])
    payload_error = (
        when(document.isNull(), "bad_response")
        .when(map_contains_key(document, ERROR_KEY), "api_error")
        .when(map_contains_key(document, RATE_LIMIT_KEY), "rate_limit")
        .when(quote.isNull() | (size(quote) == 0), "no_data")
        .when(greatest(*map(isnull, MEASURE_KEYS)), "parse_error")
    )
    return (
        with_json(responses, "_document", "", "map<string, variant>")
        .withColumn(
            "_quote", try_variant_get(document[QUOTE_KEY], "$", "map<string, string>")
        )
        .withColumn("_keys", map_keys(quote))
        .withColumns(raw_values)
        .withColumns(
            {
                **measures,
                "change_percent": coalesce(quote[CHANGE_PERCENT_KEY], lit("0%")),
            }
        )
        .withColumns({"quoted_at": col("fetched_at"), "payload_error": payload_error})
        .drop("_document", "_quote", "_keys")
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for quotes with a positive price and a non-negative volume."""
    price, volume = col("price"), col("volume")
    reason = when(price.isNull() | isnan(price) | (price <= 0), "invalid_price")
    return quotes.withColumn(
        "reject_reason", reason.when(volume.isNull() | (volume < 0), "invalid_volume")
    )


def classify_payloads(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate responses, setting ``outcome`` to ``accepted`` or the first failed check.

    Only rejected responses keep their body, which keeps the deduplication shuffle small.
    """
    outcome = coalesce("payload_error", "reject_reason", lit(ACCEPTED))
    return (
        validate_quotes(parse_quotes(responses))
        .withColumns(
            {"outcome": outcome, "body": when(outcome != ACCEPTED, col("body"))}
        )
        .drop("payload_error", "reject_reason")
        .dropDuplicates(["response_id"])
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(col("outcome") == ACCEPTED)


def filter_rejected(classified: DataFrame) -> DataFrame:
    return classified.where(col("outcome") != ACCEPTED)


def to_raw_records(quotes: DataFrame, source: str = SOURCE_FEED) -> DataFrame:
    """Add the source feed, landing date and two-digit landing hour to accepted quotes."""
    hour = lpad(F.hour("landed_at").cast("string"), 2, "0")
    return quotes.withColumns(
        {"source": lit(source), "date": date_of("landed_at"), "hour": hour}
    )


def enrich_quotes(quotes: DataFrame, version: str = WRITER_VERSION) -> DataFrame:
    """Enrich accepted quotes for the processed zone. ``processed_at`` is the landing time for deterministic replays."""
    derived_columns = {
        "price_change_pct": change_from_close(),
        "ingestion_date": date_of("landed_at"),
        "ingestion_hour": F.hour("landed_at").cast("long"),
        "day_of_week": date_format(date_of("landed_at"), "EEEE"),
        "writer_version": lit(version),
        "processed_at": col("landed_at"),
    }
    return with_processing_day(quotes.withColumns(derived_columns))


def with_processing_day(quotes: DataFrame) -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` partition columns for the processed zone."""
    day = date_of("processed_at")
    return quotes.withColumns(
        {"year": year(day), "month": month(day), "day": dayofmonth(day)}
    )


def ingest_summary(classified: DataFrame) -> DataFrame:
    """Summarize each polling run. A symbol with no accepted response fails, with its latest outcome as the reason."""
    symbol_stats = classified.groupBy("run_id", "symbol").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        count_if(col("outcome") == ACCEPTED).alias("stored"),
        max_by("outcome", struct("fetched_at", "response_id")).alias("reason"),
    )
    failed = col("stored") == 0
    return symbol_stats.groupBy("run_id").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        count("*").alias("attempted"),
        count_if(~failed).alias("succeeded"),
        count_if(failed).alias("failed"),
        (count_if(~failed) * 100 / count("*")).alias("success_pct"),
        transform(
            sort_array(collect_list(when(failed, struct("symbol", "reason")))),
            lambda failure: format_string("%s (%s)", failure.symbol, failure.reason),
        ).alias("failures"),
        (F.sum("stored") * 2).alias("records_written"),
    )


def ingest_by_symbol(classified: DataFrame) -> DataFrame:
    """Return the stored and quarantined response counts and the latest stored price per requested symbol."""
    is_accepted = col("outcome") == ACCEPTED
    return classified.groupBy("symbol").agg(
        count_if(is_accepted).alias("stored"),
        count_if(~is_accepted).alias("quarantined"),
        F.max(when(is_accepted, col("quoted_at"))).alias("last_quoted_at"),
        max_by("price", when(is_accepted, struct("quoted_at", "response_id"))).alias(
            "last_price"
        ),
    )


def lineage_manifest(processed: DataFrame, raw: DataFrame) -> DataFrame:
    """Join each processed record to its raw record. Both inputs must include the file's ``uri`` and ``size_bytes``."""
    upstream = raw.selectExpr(
        "response_id", "uri AS upstream_uri", "size_bytes AS upstream_size_bytes"
    )
    suffix = concat_ws("-", "symbol", compact_time(col("processed_at")))
    return processed.join(upstream, "response_id").select(
        "response_id",
        "symbol",
        concat(lit("s3-processed-"), suffix).alias("asset_id"),
        lit("parquet").alias("format"),
        "uri",
        "size_bytes",
        concat(lit("s3-raw-"), suffix).alias("upstream_asset_id"),
        lit("json").alias("upstream_format"),
        "upstream_uri",
        "upstream_size_bytes",
    )
