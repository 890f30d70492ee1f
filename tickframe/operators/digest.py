"""The morning digest as one table of four sections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from tickframe.operators.ranking import with_row_number
from tickframe.workspace import materialize


def build_daily_digest(
    signals: DataFrame, movers: DataFrame, trending: DataFrame, additions: DataFrame
) -> DataFrame:
    """Union the sections, each numbered from 1 and labeled with its row count. Empty sections produce no rows.

    ``movers`` and ``trending`` must already have a ``position`` column.
    """
    symbol = col("ticker").alias("symbol")
    ranked_additions = with_row_number(
        additions.withColumnRenamed("position", "scan_position"),
        ["scan_at", "scan_position"],
    )
    sections = {
        "signals": with_row_number(
            signals.select("symbol", "signal", "strength", "price"),
            ["symbol", "signal"],
        ),
        "movers": movers.select("position", "symbol", "price", "change_pct"),
        "trending": trending.select("position", symbol, "mentions"),
        "additions": ranked_additions.select("position", symbol),
    }
    digest, *other_sections = [
        df.withColumn("section", lit(name)) for name, df in sections.items()
    ]
    for df in other_sections:
        digest = digest.unionByName(df, allowMissingColumns=True)
    digest = materialize(digest)
    section_counts = digest.groupBy("section").agg(count("*").alias("section_count"))
    return digest.join(broadcast(section_counts), "section")
