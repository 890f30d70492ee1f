"""Read and write ordered symbol lists as JSON arrays.

Each list is saved as a directory with one array per chunk, so a typical list is a single JSON file and a very large
one never has to fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    from_json,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
)

from tickframe import filesystem
from tickframe.sources import schemas
from tickframe.sources.lake import Lake

SYMBOLS_PER_CHUNK = 100_000


def get_list_path(lake: Lake, list_name: str) -> str:
    return filesystem.join(lake.root, "lists", list_name)


def save_symbol_list(
    entries: DataFrame, path: str, symbols_per_chunk: int = SYMBOLS_PER_CHUNK
) -> None:
    """Save ``symbol`` values ordered by the 1-based ``position``. ``entries`` must not be read from ``path``."""
    entry = when(col("symbol").isNotNull(), struct("position", "symbol"))
    # The placeholder ensures the first chunk exists, so an empty list is saved as an empty array.
    placeholder = entries.sparkSession.sql("SELECT 1 AS position, NULL AS symbol")
    chunks = (
        entries.select("position", "symbol")
        .union(placeholder)
        .groupBy(floor((col("position") - 1) / symbols_per_chunk).alias("chunk"))
        .agg(to_json(sort_array(collect_list(entry)).symbol).alias("value"))
    )
    chunks.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("chunk").text(path)


def load_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved list or hand-written JSON array as ``list_position`` and ``symbol``. Missing lists read as empty."""
    if not filesystem.exists(spark, path):
        return schemas.create_empty_df(spark, schemas.WATCHLIST)
    raw_df = spark.read.text(path, wholetext=True)
    chunk_id = (col("chunk") if "chunk" in raw_df.columns else lit(0)).cast("long")
    symbols = from_json("value", "array<string>", {"mode": "FAILFAST"})
    entries = raw_df.select(
        chunk_id.alias("chunk"), posexplode(symbols).alias("place", "symbol")
    )
    return entries.select(
        (shiftleft("chunk", 32) + col("place") + 1).alias("list_position"), "symbol"
    )
