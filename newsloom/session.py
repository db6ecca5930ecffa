"""SparkSession setup for jobs run from the command line."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each Arrow batch is copied several times, off-heap and in the Python worker, and Spark's default suits narrow rows.
# Small batches also let Python process one batch while the JVM reads the next.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

SESSION_DEFAULTS = {
    **SMALL_ARROW_BATCH_CONF,
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat a few hundred small stages, exceeding the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts, across all threads, for each option temporarily set on a session.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_LOCK = threading.Lock()


def build_session(
    app_name: str = "newsloom", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results don't depend on these defaults, so jobs can run in any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (options or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options for work started in this context, without overriding existing values."""
    acquired_keys = []
    try:
        with _CONF_LOCK:
            for key, value in options.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _CONF_REF_COUNTS[spark, key]:
                    continue
                _CONF_REF_COUNTS[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _CONF_LOCK:
            for key in acquired_keys:
                _CONF_REF_COUNTS[spark, key] -= 1
                if not _CONF_REF_COUNTS[spark, key]:
                    del _CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
