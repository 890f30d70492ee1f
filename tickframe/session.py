"""Spark session setup with tuned defaults. Job results do not depend on these settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries that generate the same classes. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_active_conf_overrides: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tickframe").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Set a Spark config until the last thread using it exits this context, unless the session has its own value."""
    override_key = (spark, key)
    with _lock:
        should_override = (
            _active_conf_overrides[override_key] > 0
            or spark.conf.get(key, None) is None
        )
        if should_override:
            spark.conf.set(key, value)
            _active_conf_overrides[override_key] += 1
    try:
        yield
    finally:
        if should_override:
            with _lock:
                _active_conf_overrides[override_key] -= 1
                if not _active_conf_overrides[override_key]:
                    del _active_conf_overrides[override_key]
                    spark.conf.unset(key)
