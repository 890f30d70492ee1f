import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import (
    MONDAY,
    list_data_files,
    frame,
    append_input_files,
    quote,
    make_quote_body,
    make_quote_series,
    make_response,
)
from tests.comparing import to_records, to_sorted_tuples
from tickframe.operators.quotes import price_anomalies
from tickframe.operators.responses import (
    classify_payloads,
    ingest_summary,
    validate_quotes,
)
from tickframe.plans import ingest
from tickframe.plans.maintenance import compact_processed_zone
from tickframe.queries.ingest import (
    backfill_job,
    lineage_manifest,
    timestamp_migration_job,
)
from tickframe.queries.runs import collect_and_analyze_job, end_of_day_job
from tickframe.sources import tables
from tickframe.sources.lake import RUN_LOG, Lake

LATE = datetime(2025, 3, 9, 2, 30, 0, 123456)
RESPONSES = [
    make_response(1, make_quote_body()),
    make_response(1, make_quote_body()),
    make_response(2, make_quote_body(price="200")),
    make_response(3, make_quote_body(previous_close=...), "KWOJ", landed_at=LATE),
    make_response(4, '{"Note": "wait"}', "JYQO"),
]


def test_first_failed_check_determines_outcome(spark):
    # Synthetic payloads, most of them intentionally invalid.
    outcomes = {
        "[]": "bad_response",
        make_quote_body()[:-1]: "bad_response",
        '{"Note": "wait", "Error Message": null}': "api_error",
        '{"Note": "old", "Global Quote": {"05. price": "1"}}': "rate_limit",
        '{"Global Quote": {}}': "no_data",
        make_quote_body(price="-1", volume="1.5"): "parse_error",
        make_quote_body(high=None): "parse_error",
        make_quote_body(price=..., volume="-1"): "invalid_price",
        make_quote_body(volume="-100"): "invalid_volume",
        make_quote_body(price="0.01", volume="0"): "accepted",
        '{"Global Quote": {"05. price": 2.5, "Note": "delayed"}}': "accepted",
    }
    responses_df = frame(
        spark,
        [make_response(response_id, body) for response_id, body in enumerate(outcomes)],
        "quote_responses",
    )
    assert to_sorted_tuples(
        classify_payloads(responses_df), "response_id", "outcome"
    ) == list(enumerate(outcomes.values()))


def test_validation_rejects_null_and_nan_values(spark):
    quotes_df = frame(
        spark,
        [(1, float("nan"), 1), (2, None, 1), (3, 1.0, None)],
        "id int, price double, volume bigint",
    )
    reasons = to_sorted_tuples(validate_quotes(quotes_df), "id", "reject_reason")
    assert reasons == [
        (1, "invalid_price"),
        (2, "invalid_price"),
        (3, "invalid_volume"),
    ]


def test_anomaly_thresholds_are_exclusive_and_apply_to_price_drops(spark):
    moves = [
        (120, 100),
        (125, 100),
        (130, 100),
        (140, 100),
        (75, 100),
        (100, 0),
        (100, None),
        (None, 100),
    ]
    quotes = [
        quote(quote_id, "ZQVA", MONDAY, price, previous_close=close)
        for quote_id, (price, close) in enumerate(moves)
    ]
    anomalies = to_sorted_tuples(
        price_anomalies(frame(spark, quotes, "stock_quotes")),
        "price",
        "severity",
        "change_percent",
    )
    assert anomalies == [
        (75, "medium", 25),
        (125, "medium", 25),
        (130, "medium", 30),
        (140, "high", 40),
    ]


def test_symbol_is_reported_failed_only_if_all_attempts_in_run_fail(spark):
    retries = [
        make_response(5, "{}", "ZQVA"),
        make_response(0, "{}", "JYQO", fetched_at=LATE),
    ]
    summary_df = ingest_summary(
        classify_payloads(frame(spark, RESPONSES + retries, "quote_responses"))
    )
    assert to_sorted_tuples(
        summary_df, "attempted", "succeeded", "failures", "records_written"
    ) == [(3, 2, ["JYQO (no_data)"], 6)]


def test_retry_after_failure_between_sinks_completes_without_duplicates(spark, lake):
    def failing_sink(*_):
        raise OSError("the store went away")

    responses_df = frame(spark, RESPONSES, "quote_responses")
    with pytest.raises(OSError, match="went away"):
        ingest.ingest_quotes(
            lake,
            responses_df.where("response_id < 3"),
            [ingest.write_raw_quotes, failing_sink],
        )
    for _ in range(2):
        assert ingest.ingest_quotes(lake, responses_df).outcomes == {
            "accepted": 3,
            "rate_limit": 1,
        }

    raw_rows = to_sorted_tuples(
        lake.read(tables.RAW_QUOTES), "response_id", "date", "hour", "source"
    )
    assert raw_rows[2:] == [(3, date(2025, 3, 9), "02", "global-quote")]
    processed_rows = to_sorted_tuples(
        lake.read(tables.PROCESSED_QUOTES),
        "response_id",
        "price_change_pct",
        "day_of_week",
        "day",
    )
    assert processed_rows == [
        (1, 0.6711, "Monday", 3),
        (2, 34.2282, "Monday", 3),
        (3, 0, "Sunday", 9),
    ]
    assert to_sorted_tuples(lake.read(tables.QUARANTINE), "outcome", "body") == [
        ("rate_limit", '{"Note": "wait"}')
    ]
    assert to_sorted_tuples(
        lake.read(tables.PRICE_ALERTS), "response_id", "severity"
    ) == [(2, "high")]
    assert to_sorted_tuples(lake.read(tables.INGEST_RUNS), "run_id", "failed") == [
        ("run-1", 1)
    ]


def test_reads_multiline_json_raw_files(lake):
    partition_dir = Path(lake.path(tables.RAW_QUOTES), "date=2025-03-03", "hour=09")
    partition_dir.mkdir(parents=True)
    (partition_dir / "ZQVA.json").write_text(
        json.dumps({"symbol": "ZQVA", "price": 1.5}, indent=2)
    )
    assert to_sorted_tuples(
        lake.read(tables.RAW_QUOTES, multiLine=True), "symbol", "price", "hour"
    ) == [("ZQVA", 1.5, "09")]


def test_lineage_references_files_containing_each_record(spark, tmp_path):
    manifest = to_records(
        lineage_manifest(spark, append_input_files(tmp_path, quote_responses=RESPONSES))
    )
    assert sorted(
        (entry["response_id"], entry["upstream_asset_id"]) for entry in manifest
    ) == [
        (1, "s3-raw-ZQVA-20250303100000"),
        (2, "s3-raw-ZQVA-20250303100000"),
        (3, "s3-raw-KWOJ-20250309023000"),
    ]
    for entry in manifest:
        processed_path, raw_path = (
            Path(unquote(urlparse(entry[column]).path))
            for column in ("uri", "upstream_uri")
        )
        assert (
            entry["response_id"]
            in pq.ParquetFile(processed_path).read()["response_id"].to_pylist()
        )
        assert entry["response_id"] in [
            json.loads(line)["response_id"]
            for line in raw_path.read_text().splitlines()
        ]
        assert (entry["size_bytes"], entry["upstream_size_bytes"]) == (
            processed_path.stat().st_size,
            raw_path.stat().st_size,
        )


@pytest.mark.parametrize("job", [collect_and_analyze_job, end_of_day_job])
def test_skips_rebuild_when_no_response_is_accepted(spark, tmp_path, lake, job):
    data_dir = append_input_files(
        tmp_path,
        stock_quotes=make_quote_series("ZQVA", [1, 2]),
        quote_responses=RESPONSES[-1:],
    )
    assert job(spark, data_dir, lake.root).isEmpty()
    assert lake.read(tables.QUARANTINE).count() == 1
    assert not lake.has(tables.DAILY_STATS)


def test_migration_reads_parquet_nanosecond_timestamps(spark, tmp_path, lake):
    legacy_table = pa.table(
        {"quote_id": [1], "quoted_ns": pa.array([-1], pa.timestamp("ns"))}
    )
    pq.write_table(legacy_table, tmp_path / "legacy_quotes.parquet")
    for _ in range(2):
        migrated_df = timestamp_migration_job(spark, str(tmp_path), lake.root)
        assert to_sorted_tuples(migrated_df, "quoted_at", "processed_at") == [
            (datetime(1969, 12, 31, 23, 59, 59, 999999), None)
        ]
    assert pq.read_table(lake.path(tables.MIGRATED_QUOTES)).schema.field(
        "quoted_at"
    ).type == pa.timestamp("us")
    assert lake.read(RUN_LOG).first().figures == {
        "converted": "1",
        "failed": "0",
        "rows_written": "1",
    }


def write_legacy_file(path: Path, first_id: int, rows: int = 2_000) -> bytes:
    """Write quotes timestamped near the Unix epoch to Parquet, 500 per row group, and return the file's bytes."""
    ids = pa.array(range(first_id, first_id + rows), pa.int64())
    table = pa.table(
        {
            "quote_id": ids,
            "symbol": pa.repeat("ZQVA", rows),
            "quoted_ns": ids,
            "volume": ids,
        }
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table, path, row_group_size=500)
    return path.read_bytes()


def test_migration_logs_corrupt_files_and_skips_all_their_rows(spark, tmp_path, lake):
    legacy_dir = tmp_path / "legacy_quotes.parquet"
    write_legacy_file(legacy_dir / "good [1] 100%.parquet", 0)
    write_legacy_file(legacy_dir / "no_rows.parquet", 0, rows=0)
    # Intentionally corrupt two files: one is truncated, and the other has a corrupt row group but a valid footer.
    content = write_legacy_file(legacy_dir / "torn.parquet", 10_000)
    last_group_offset = (
        pq.read_metadata(legacy_dir / "torn.parquet")
        .row_group(3)
        .column(0)
        .dictionary_page_offset
    )
    (legacy_dir / "torn.parquet").write_bytes(
        content[:last_group_offset] + b"\xff" * 100 + content[last_group_offset + 100 :]
    )
    (legacy_dir / "cut.parquet").write_bytes(content[:1000])
    assert timestamp_migration_job(spark, str(tmp_path), lake.root).count() == 2_000
    log_df = lake.read(RUN_LOG).selectExpr(
        "substring_index(figures.file, '/', -1)", "figures.converted", "figures.failed"
    )
    assert to_sorted_tuples(log_df) == [
        (None, "2", "2"),
        ("cut.parquet", None, None),
        ("torn.parquet", None, None),
    ]


def test_backfill_loads_repaired_file_without_duplicates(spark, tmp_path, lake):
    data_dir = append_input_files(tmp_path, stock_quotes=make_quote_series("ZQVA", [1]))
    repaired_path = tmp_path / "old" / "1970-01-01_b.parquet"
    write_legacy_file(repaired_path.with_name("1970-01-01_a.parquet"), 0, rows=3)
    valid_content = write_legacy_file(repaired_path, 3, rows=2)
    for content, status, row_count in (
        (valid_content[:50], "failed", 3),
        (valid_content, "converted", 5),
    ):
        repaired_path.write_bytes(content)
        summary_df = backfill_job(
            spark, data_dir, lake.root, old_files=str(repaired_path.parent)
        )
        assert to_sorted_tuples(
            summary_df, "date", "file_status", "migrated_rows", "symbols"
        ) == [
            (date(1970, 1, 1), status, row_count, 1),
            (MONDAY.date(), None, 0, 1),
        ]


def test_late_arriving_response_updates_run_summary(spark, lake):
    first_batch = [make_response(1, make_quote_body()), make_response(2, None, "KWOJ")]
    for batch in (
        first_batch,
        [
            make_response(
                3,
                make_quote_body(),
                "VXUQ",
                fetched_at=datetime(2025, 3, 1),
                landed_at=LATE,
            )
        ],
    ):
        ingest.ingest_quotes(
            lake, frame(spark, batch, "quote_responses"), [ingest.write_run_summaries]
        )
    assert to_sorted_tuples(
        lake.read(tables.INGEST_RUNS), "date", "attempted", "failed"
    ) == [(date(2025, 3, 1), 3, 1)]


def test_compaction_merges_schemas_and_rejects_in_place_writes(spark, tmp_path, lake):
    source_lake = Lake(spark, str(tmp_path / "fragmented"))
    partition_dir = Path(
        source_lake.path(tables.PROCESSED_QUOTES), "year=2025", "month=03", "day=03"
    )
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"quote_id": [1], "writer_version": ["1.0.0"]}),
        partition_dir / "first.parquet",
    )
    pq.write_table(pa.table({"quote_id": [2]}), partition_dir / "second.parquet")
    (partition_dir / "notes.txt").write_text("not data")

    compacted_df = compact_processed_zone(source_lake, lake)
    assert to_sorted_tuples(compacted_df, "quote_id", "writer_version", "month") == [
        (1, "1.0.0", 3),
        (2, None, 3),
    ]
    assert len(list_data_files(lake.path(tables.PROCESSED_QUOTES))) == 1
    with pytest.raises(ValueError, match="another lake"):
        compact_processed_zone(source_lake, Lake(spark, f"file:{source_lake.root}/"))
