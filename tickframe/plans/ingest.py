"""Ingest landed quote responses.

Every sink is idempotent and skips responses it has already written. A run that fails between sinks can therefore
be completed by rerunning it, and late-arriving duplicates are dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence

from tickframe.functions.times import date_of
from tickframe.operators import responses as ops
from tickframe.operators.lookup import lookup_join
from tickframe.operators.quotes import price_anomalies
from tickframe.sources import tables
from tickframe.sources.lake import Lake
from tickframe.workspace import materialize, run_concurrently

Sink = Callable[[Lake, DataFrame], None]

_RESPONSE = ["response_id"]


def write_raw_quotes(lake: Lake, classified: DataFrame) -> None:
    lake.append_new(
        tables.RAW_QUOTES, ops.to_raw_records(ops.accepted(classified)), _RESPONSE
    )


def write_quotes(lake: Lake, classified: DataFrame) -> None:
    lake.append_new(
        tables.PROCESSED_QUOTES, ops.enrich_quotes(ops.accepted(classified)), _RESPONSE
    )


def write_quarantine(lake: Lake, classified: DataFrame) -> None:
    lake.append_new(
        tables.QUARANTINE,
        ops.filter_rejected(classified).withColumn("date", date_of("landed_at")),
        _RESPONSE,
    )


def write_price_alerts(lake: Lake, classified: DataFrame) -> None:
    alerts = price_anomalies(ops.accepted(classified)).withColumn(
        "date", date_of("landed_at")
    )
    lake.append_new(tables.PRICE_ALERTS, alerts, _RESPONSE)


def write_run_summaries(lake: Lake, classified: DataFrame) -> None:
    """Recompute each affected run's summary from all its stored outcomes, so late-arriving responses are included."""
    outcomes = classified.withColumn("date", date_of("fetched_at"))
    run_ids = classified.select("run_id").distinct()
    lake.append_new(tables.RESPONSE_OUTCOMES, outcomes, _RESPONSE)
    existing_runs = lake.read(tables.INGEST_RUNS).join(run_ids, "run_id")
    dates = outcomes.select("date").union(
        existing_runs.select(explode(sequence("date", date_of("ended_at"))))
    )
    run_outcomes = lookup_join(
        lake.read_partitions_of(tables.RESPONSE_OUTCOMES, dates),
        run_ids,
        ["run_id"],
        _RESPONSE,
    )
    summaries = ops.ingest_summary(run_outcomes).withColumn(
        "date", date_of("started_at")
    )
    lake.replace_rows(
        tables.INGEST_RUNS,
        summaries,
        ["run_id"],
        stale=existing_runs.select("run_id", "date"),
    )


ZONE_SINKS = (write_raw_quotes, write_quotes, write_quarantine)
ALL_SINKS = (*ZONE_SINKS, write_price_alerts, write_run_summaries)


@dataclass(frozen=True)
class IngestResult:
    """An ingest's deduplicated responses and their outcomes, including those already written by an earlier run."""

    classified: DataFrame
    outcomes: dict[str, int]

    @property
    def accepted(self) -> int:
        return self.outcomes.get(ops.ACCEPTED, 0)


def ingest_quotes(
    lake: Lake, responses: DataFrame, sinks: Sequence[Sink] = ALL_SINKS
) -> IngestResult:
    """Parse and validate each payload once, then write the result to all sinks."""
    classified = materialize(ops.classify_payloads(responses))
    write_tasks = [partial(sink, lake, classified) for sink in sinks]
    outcome_counts, *_ = run_concurrently(
        lake.spark, classified.groupBy("outcome").count().collect, *write_tasks
    )
    lake.record("ingest", **dict(outcome_counts))
    return IngestResult(classified, dict(outcome_counts))


def build_lineage(lake: Lake) -> DataFrame:
    """Map each ingested quote to its files in the processed and raw zones."""
    processed = lake.read(tables.PROCESSED_QUOTES, with_files=True)
    return ops.lineage_manifest(
        processed, lake.read(tables.RAW_QUOTES, with_files=True)
    )
