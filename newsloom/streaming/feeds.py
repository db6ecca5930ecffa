"""Streaming ingestion of feed polls."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from newsloom.actions import materialize_with_size
from newsloom.operators import ingest
from newsloom.plans.ingest import ARTICLE_COLUMNS, ingest_items
from newsloom.relational import filter_by_keys
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources import rss
from newsloom.sources.store import Store
from newsloom.streaming.runner import (
    CATCH_UP_TRIGGER,
    ROCKSDB_STATE_CONF,
    Pace,
    run_stream,
)


def ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest feed polls as they arrive, and return the articles that the stream has added to ``raw_news``.

    Feeds repeat their items across polls. The stream keeps every payload ID and link in on-disk state with no
    expiry, so only new links are looked up in ``raw_news``, which other jobs also write to. Each micro-batch appends
    its own articles and never rewrites the table. Changes to the source registry take effect within seconds.
    """
    store = Store(spark, tables_dir, settings)

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        # Spark commits state while computing a micro-batch, so the batch must be evaluated fully and exactly once.
        new_records_df, size = materialize_with_size(batch_df, "link")
        if size.rows:
            parsed_df = new_records_df.filter("link IS NULL").select("payload.*")
            items_df = filter_by_keys(
                rss.feed_items(parsed_df), new_records_df, "link", size
            )
            # A replay may see a different registry, so a unique label keeps it from being skipped.
            # Articles already in raw_news are not inserted again.
            ingest_items(
                store, parsed_df, items_df, settings, f"{label}-{uuid.uuid4().hex}"
            )

    def run_with_registry(registry_df: DataFrame) -> bool:
        polls_df = store.read_stream("feed_payloads", pace.files_per_batch)
        stream_df = deduplicate_polls(
            polls_df.join(ingest.active_feeds(registry_df), "source_name", "left_semi")
        )

        def is_registry_stale() -> bool:
            return set(store.read("source_registry").inputFiles()) != set(
                registry_df.inputFiles()
            )

        return run_stream(
            stream_df,
            store,
            "ingest-unseen",
            pace,
            ingest_batch,
            ROCKSDB_STATE_CONF,
            is_registry_stale,
        )

    while not run_with_registry(store.read("source_registry")):
        pass
    ingest_commits = store.commits("raw_news", "ingest-*")
    return (
        store.rows_of("raw_news", ingest_commits)
        .select(*ARTICLE_COLUMNS)
        .drop("news_id", "summary_original", "image_url")
    )


def deduplicate_polls(polls_df: DataFrame) -> DataFrame:
    """Emit one row per parsed ``payload`` and one per ``link``, in the micro-batch where each first appears.

    Only the keys are stored in state. Picking the earliest occurrence of a new link is left to the batch
    handler, which sees all of its occurrences.
    """
    parsed_df = rss.parse_payloads(polls_df)
    payload_struct = f"struct(payload_id, string(NULL) AS link, struct({', '.join(parsed_df.columns)}) AS payload)"
    links_expr = "array_distinct(array_compact(nvl(items.link, array())))"
    link_structs = f"transform({links_expr}, link -> struct(bigint(NULL) AS payload_id, link, NULL AS payload))"
    return parsed_df.select(
        inline(expr(f"array({payload_struct}) || {link_structs}"))
    ).dropDuplicates(["payload_id", "link"])
