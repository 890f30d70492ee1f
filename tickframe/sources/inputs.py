"""Input table readers. Each table is a file or directory named ``TABLE.parquet``, read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickframe import filesystem
from tickframe.sources import schemas

# Uppercase words that look like tickers but rarely are. Used when the inputs have no stop_words table.
# One category per line: short words, emphasis, job titles, finance, places, forum slang, trading terms.
DEFAULT_STOP_WORDS = """
    A ALL AND ANY ARE AT BE BUT BY FOR FROM I IF IN IS IT MY NO NOT OF ON OR SO THAT THE THIS TO UP WE WHY WITH YES YOU
    BEST BIG FREE HUGE NEVER NEW NEXT NOW REAL SAFE TODAY
    CEO CFO CIO COO CTO VP
    CPI EPS ETF EUR FDA FED GAAP GDP IPO IRS ROI SEC USD YOY YTD
    EU NYC UK US USA
    BTW DD EDIT FOMO FUD HODL IMO LOL OMG TLDR YOLO
    ATH BUY CALL CASH DIP HOLD ITM LONG OPEN OTM PUT RISK SELL SHORT STOP
""".split()


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``folder``, which may be any path or URI that Spark can read."""

    spark: SparkSession
    folder: str

    def quotes(self) -> DataFrame:
        return self._read("stock_quotes")

    def legacy_quotes(self) -> DataFrame:
        return self._read("legacy_quotes")

    def responses(self) -> DataFrame:
        return self._read_bodies("quote_responses", "response_id")

    def listings(self) -> DataFrame:
        return self._read_bodies("forum_listings", "listing_id")

    def threads(self) -> DataFrame:
        return self._read_bodies("forum_threads", "fetch_id")

    def list_edits(self) -> DataFrame:
        return self._read("list_edits")

    def signal_settings(self) -> DataFrame:
        return self._read("signal_settings")

    def watchlist(self) -> DataFrame:
        """Read the initial watchlist, or return an empty DataFrame if it is missing."""
        return self._read_optional("watchlist")

    def ignore_list(self) -> DataFrame:
        """Read the initial ignore list, or return an empty DataFrame if it is missing."""
        return self._read_optional("ignore_list")

    def stop_words(self) -> DataFrame:
        """Read the stop words, falling back to ``DEFAULT_STOP_WORDS`` if the table is missing."""
        if filesystem.exists(self.spark, self.path("stop_words")):
            return self._read("stop_words")
        return self.spark.range(1).select(
            explode(lit(DEFAULT_STOP_WORDS)).alias("word")
        )

    def skipped_words(self) -> DataFrame:
        """Return the words excluded from mentions (stop words and the ignore list) as a ``ticker`` column."""
        return (
            self.stop_words().toDF("ticker").union(self.ignore_list().select("ticker"))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory. A glob also matches a single file.
        return reader.parquet(filesystem.join(self.folder, f"{{{table}}}.parquet"))

    def path(self, table: str) -> str:
        return filesystem.join(self.folder, f"{table}.parquet")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
            self.path(table)
        )

    def _read_bodies(self, table: str, id_column: str) -> DataFrame:
        """Read raw payloads, repartitioning if needed to use every core, since parsing costs far more than reading."""
        df = self._read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, id_column)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def _read_optional(self, table: str) -> DataFrame:
        if filesystem.exists(self.spark, self.path(table)):
            return self._read(table)
        return schemas.create_empty_df(self.spark, schemas.SCHEMAS_BY_TABLE[table])
