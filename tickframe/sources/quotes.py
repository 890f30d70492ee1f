"""Readers for the processed zone: historical quotes plus a lake's backfilled and ingested quotes."""

from pyspark.sql import DataFrame

from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.tables import BACKFILLED_QUOTES, PROCESSED_QUOTES


def read_ingested_quotes(lake: Lake) -> DataFrame:
    """Read the quotes written to the processed zone by ingestion jobs."""
    ingested_quotes = lake.read(PROCESSED_QUOTES).where("response_id IS NOT NULL")
    return ingested_quotes.drop("quote_id", *PROCESSED_QUOTES.partition_by)


def read_all_quotes(inputs: Inputs, lake: Lake) -> DataFrame:
    """Union the historical, ingested and backfilled quotes. Historical quotes are read in place, never copied."""
    quotes = historical_quotes = inputs.quotes()
    if lake.has(PROCESSED_QUOTES):
        ingested_quotes = read_ingested_quotes(lake).select(
            *historical_quotes.drop("quote_id").columns, "response_id"
        )
        quotes = quotes.unionByName(ingested_quotes, allowMissingColumns=True)
    if lake.has(BACKFILLED_QUOTES):
        quotes = quotes.unionByName(
            lake.read(BACKFILLED_QUOTES).drop("date"), allowMissingColumns=True
        )
    return quotes


def open_quotes(inputs: Inputs, lake_root: str | None = None) -> DataFrame:
    """Return ``read_all_quotes`` for the lake at ``lake_root`` if given, otherwise only the historical quotes."""
    return (
        read_all_quotes(inputs, Lake(inputs.spark, lake_root))
        if lake_root
        else inputs.quotes()
    )
