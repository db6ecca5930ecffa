"""Helpers for running streaming queries that write to the store."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from newsloom.folders import materialize
from newsloom.session import configured
from newsloom.sources.store import Store

RECHECK_SECONDS = 10

# RocksDB keeps unbounded state on disk, and changelog checkpointing uploads only each micro-batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as '30 seconds'. If set, the query runs until stopped.
            Otherwise it terminates after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    pace: Pace,
    write_batch: Callable[[DataFrame, str], object],
    options: Mapping[str, str] | None = None,
    is_outdated: Callable[[], bool] = bool,
) -> bool:
    """Call ``write_batch`` on each micro-batch, with a batch label that is stable across replays.

    The Spark ``options`` apply only to this query. Returns False if ``is_outdated`` stopped it due to a stale plan.
    """
    write_lock = threading.Lock()
    stop_event = threading.Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with write_lock:
            if stop_event.is_set():
                raise InterruptedError(f"the stream {name} was stopped")
            write_batch(batch_df, f"{name}-{batch_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with configured(stream.sparkSession, options or {}):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.state_dir}/_checkpoints/{name}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
    try:
        while not query.awaitTermination(RECHECK_SECONDS):
            if is_outdated():
                return False
        return True
    finally:
        # Stopping a query doesn't interrupt the Python callback, which must not write concurrently with the next run.
        with write_lock:
            stop_event.set()
        query.stop()


def run_aggregation(
    stream: DataFrame,
    store: Store,
    name: str,
    pace: Pace,
    write_changes: Callable[[DataFrame, str], object],
) -> None:
    """Run a stateful query with `run_stream`, passing each micro-batch's updated groups to ``write_changes``.

    Spark commits state while it computes a micro-batch, so every batch is fully materialized exactly once,
    even when it is a replay whose writes are skipped.
    """
    run_stream(
        stream,
        store,
        name,
        pace,
        lambda updates_df, batch_label: write_changes(
            materialize(updates_df), batch_label
        ),
    )
