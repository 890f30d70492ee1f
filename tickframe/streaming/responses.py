"""Streaming jobs for incoming quote responses.

Responses are deduplicated against the target tables instead of streaming state, so duplicates can arrive
arbitrarily late and no state accumulates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickframe.plans.ingest import ZONE_SINKS, ingest_quotes, write_price_alerts
from tickframe.settings import StreamSettings
from tickframe.sources.lake import Lake
from tickframe.streaming.runner import start_stream


def stream_ingest(
    responses: DataFrame, lake: Lake, stream_settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Write each accepted response once to the raw and processed zones, and quarantine rejected responses."""

    def ingest_batch(batch: DataFrame, _: int) -> None:
        ingest_quotes(lake, batch, ZONE_SINKS)

    return start_stream(
        responses, lake, "ingest", ingest_batch, stream_settings.interval
    )


def stream_price_alerts(
    responses: DataFrame, lake: Lake, stream_settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Write one alert for each accepted response whose price deviates sharply from its previous close."""

    def write_batch_alerts(batch: DataFrame, _: int) -> None:
        ingest_quotes(lake, batch, [write_price_alerts])

    return start_stream(
        responses, lake, "price_alerts", write_batch_alerts, stream_settings.interval
    )
