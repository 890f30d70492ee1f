"""Builders for small test inputs. All symbols, posts and responses are synthetic."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.operators.responses import MEASURE_KEYS
from tickframe.operators.segments import MAX_GROUP_ROWS_SETTING
from tickframe.sources.schemas import SCHEMAS_BY_TABLE

MONDAY = datetime(2025, 3, 3, 10)
SCAN_TIME = datetime(2025, 3, 4, 22)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def override_max_group_rows(
    spark: SparkSession, max_rows: int
) -> AbstractContextManager:
    return setting(spark, MAX_GROUP_ROWS_SETTING, max_rows)


def _to_arrow_table(rows: Sequence[Mapping | tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, rows: Sequence[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS_BY_TABLE.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, ddl), ddl)


def append_input_files(folder: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Append one Parquet file to each named input table in ``folder``."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS_BY_TABLE[table_name]),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all data files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def quote(
    quote_id: int, symbol: str, quoted_at: datetime, price: float | None, **fields
) -> dict:
    row = {
        "quote_id": quote_id,
        "symbol": symbol,
        "quoted_at": quoted_at,
        "price": price,
    }
    return {**row, "volume": 100, "processed_at": quoted_at, **fields}


def make_quote_series(
    symbol: str,
    prices: Sequence[float | None],
    first_id: int = 0,
    step: timedelta = timedelta(minutes=5),
):
    return [
        quote(first_id + index, symbol, MONDAY + step * index, price)
        for index, price in enumerate(prices)
    ]


def make_quote_body(**measures) -> str:
    """Build a successful quote API response body. Pass ``...`` for a measure to omit it."""
    values = {"price": "150", "volume": "1000", "previous_close": "149", **measures}
    return json.dumps(
        {
            "Global Quote": {
                MEASURE_KEYS[name]: text
                for name, text in values.items()
                if text is not ...
            }
        }
    )


def make_response(
    response_id: int, body: str | None, symbol: str = "ZQVA", **fields
) -> dict:
    timestamps = {"fetched_at": MONDAY, "landed_at": MONDAY}
    return {
        "response_id": response_id,
        "run_id": "run-1",
        "symbol": symbol,
        "body": body,
        **timestamps,
        **fields,
    }


def post(
    post_id: str,
    title: str,
    selftext: str | None = "",
    created_at: datetime = SCAN_TIME,
) -> dict:
    epoch_seconds = created_at.replace(tzinfo=UTC).timestamp()
    return {
        "id": post_id,
        "title": title,
        "selftext": selftext,
        "created_utc": epoch_seconds,
    }


def _make_page(entries: Sequence[dict]) -> dict:
    return {"data": {"children": [{"data": entry} for entry in entries]}}


def listing(
    listing_id: int, posts: Sequence[dict], scan_at: datetime = SCAN_TIME, **fields
) -> dict:
    row = {
        "listing_id": listing_id,
        "community": "quillpit",
        "scan_at": scan_at,
        "fetched_at": scan_at,
    }
    return {**row, "body": json.dumps(_make_page(posts)), **fields}


def thread(
    fetch_id: int,
    post_id: str,
    comments: Sequence[str | None],
    scan_at: datetime = SCAN_TIME,
    **fields,
) -> dict:
    row = {
        "fetch_id": fetch_id,
        "community": "quillpit",
        "post_id": post_id,
        "scan_at": scan_at,
        "fetched_at": scan_at,
    }
    return {
        **row,
        "body": json.dumps(
            [_make_page([]), _make_page([{"body": text} for text in comments])]
        ),
        **fields,
    }
