"""Market analytics on Spark: stock quotes, buy signals and ticker mentions in investor forums."""

__version__ = "1.0.0"
