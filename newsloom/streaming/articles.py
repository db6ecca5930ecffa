"""Streaming jobs for article triage, per-slot rankings and upserts of published articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc

from newsloom.operators import selection, triage, writes
from newsloom.plans.inputs import union_eligible_replies
from newsloom.plans.writes import apply_writes
from newsloom.relational import first_per_key
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store
from newsloom.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    run_aggregation,
    run_stream,
)


def triage_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update ``triage_decisions`` as model replies arrive for the articles queued when the stream first started.

    The streaming state holds each queued article's latest reply per pass, so arrival order doesn't matter
    and a retry can change a decision. Decisions are provisional until `triage_articles` writes them
    to ``raw_news``.
    """
    store = Store(spark, tables_dir, settings)
    queued_df = store.replace(
        "triage_queue", triage.queue(store.read("raw_news")), "at-start"
    )

    def upsert_decisions(batch_df: DataFrame, label: str) -> None:
        decisions_df = triage.decide(
            queued_df, triage.read_passes(batch_df, settings)
        ).filter("triage IS NOT NULL")
        store.upsert(
            "triage_decisions",
            decisions_df.withColumn("triage_reply_id", col("triage.reply_id")),
            label,
        )
        store.compact("triage_decisions")

    sources = (
        store.read_stream(name, pace.files_per_batch)
        for name in ("model_replies", "model_calls")
    )
    replies_df = union_eligible_replies(*sources, settings).join(
        queued_df, "news_id", "left_semi"
    )
    run_aggregation(
        triage.latest_passes(replies_df), store, "triage", pace, upsert_decisions
    )
    return store.read("triage_decisions")


def top_k_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each slot's provisional top-k articles and candidate count in ``slot_standings`` as approvals arrive.

    The stream also sees updates from jobs that approve articles or move them out of the approved status.
    Because a top-ranked article can drop out, the ranking fields of every candidate are stored in
    ``slot_entries``, and each micro-batch re-ranks the affected slots.
    """
    store = Store(spark, tables_dir, settings)

    def update_rankings(batch_df: DataFrame, label: str) -> None:
        is_candidate = (col("status") == "approved") & (
            col("relevance_score") >= settings.gate
        )
        changes_df = batch_df.withColumns(
            {"competes": is_candidate, "version": col("commit_no")}
        )
        changes_df = changes_df.filter("competes OR version > 0")
        changes_df = selection.with_tier(
            selection.with_slot(changes_df, settings),
            store.read("source_registry"),
            settings,
        )
        # Safe to broadcast: there is one slot per weekday, regardless of the number of articles.
        affected_slots_df = broadcast(
            store.append("slot_entries", changes_df, label).select("slot").distinct()
        )
        entries_df = store.read("slot_entries").join(
            affected_slots_df, "slot", "left_semi"
        )
        candidates_df = first_per_key(
            entries_df, ["news_id"], [desc("version")]
        ).filter("competes")
        counts_df = candidates_df.groupBy("slot").agg(count("*").alias("contenders"))
        unchanged_df = store.read("slot_standings").join(
            affected_slots_df, "slot", "left_anti"
        )
        rankings_df = (
            selection.select_top_picks(candidates_df, settings)
            .join(counts_df, "slot")
            .select(unchanged_df.columns)
        )
        store.replace("slot_standings", unchanged_df.union(rankings_df), label)
        store.compact("slot_entries")

    run_stream(
        store.read_stream("raw_news", pace.files_per_batch),
        store,
        "standings",
        pace,
        update_rankings,
    )
    return store.read("slot_standings").drop("tier", "created_at")


def published_upsert_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert incoming writes into ``published_news`` exactly once, and return it with each row's write count.

    Each micro-batch writes only its own rows. Compaction is left to ``compact_tables``.
    """
    store = Store(spark, tables_dir, settings)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        apply_writes(store, batch_df, settings)

    run_stream(
        store.read_stream("published_writes", pace.files_per_batch),
        store,
        "writes",
        pace,
        upsert_batch,
    )
    write_counts_df = (
        writes.accepted(store.read("write_ledger")).groupBy("news_id").count()
    )
    return (
        store.read("published_news")
        .join(write_counts_df, "news_id", "left")
        .selectExpr(
            *(
                "news_id",
                "headline",
                "slug",
                "image_url",
                "publication_status",
                "published_at",
            ),
            "embedding IS NOT NULL AS has_embedding",
            "created_at",
            "updated_at",
            "zeroifnull(count) AS writes_applied",
        )
    )
