"""Select the articles to publish in each slot: score threshold, ranking and top-k cutoff."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, explode, expr, lit, when

from newsloom.functions.times import publishing_slot
from newsloom.relational import update_with_timestamp, top_k_per_key
from newsloom.settings import Settings

UNSELECTED_FLAG = "rejected_nao_top3"
EVER_APPROVED = f"status IN ('approved', 'published') OR qa_flags = '{UNSELECTED_FLAG}'"


def approved(raw_news: DataFrame) -> DataFrame:
    return raw_news.filter("status = 'approved'")


def above_gate(articles: DataFrame, settings: Settings) -> DataFrame:
    return articles.filter(col("relevance_score") >= settings.gate)


def with_slot(articles: DataFrame, settings: Settings) -> DataFrame:
    """Add ``slot``, the first weekday morning run at or after each article's creation time."""
    return articles.withColumn(
        "slot", publishing_slot("created_at", settings.time_zone, settings.publish_hour)
    )


def with_tier(
    articles: DataFrame, source_registry: DataFrame, settings: Settings
) -> DataFrame:
    """Add the authority ``tier`` of each article's source, falling back to the default tier."""
    joined = articles.join(
        source_registry.select("source_name", "tier"), "source_name", "left"
    )
    return joined.withColumn(
        "tier", coalesce("tier", lit(settings.default_tier).cast("decimal(2,1)"))
    )


def best_first() -> list[Column]:
    """Return the ranking order: relevance score, with ties broken by source tier, creation time and ID."""
    return [desc("relevance_score"), desc("tier"), asc("created_at"), asc("news_id")]


def contenders(
    raw_news: DataFrame, source_registry: DataFrame, settings: Settings
) -> DataFrame:
    """Return approved articles that meet the score threshold, with their slot and tier."""
    return with_tier(
        with_slot(above_gate(approved(raw_news), settings), settings),
        source_registry,
        settings,
    )


def select_top_picks(eligible: DataFrame, settings: Settings) -> DataFrame:
    """Return the top-ranked articles in each slot, with their rank in ``place``."""
    return top_k_per_key(eligible, ["slot"], best_first(), settings.picks)


def filter_publishable(articles: DataFrame, settings: Settings) -> DataFrame:
    """Keep articles that pass both duplicate checks and the score threshold, so duplicates are never ranked."""
    return above_gate(articles, settings).filter("keeper_id IS NULL AND NOT is_dup")


def assign_outcomes(
    ranked: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Derive each article's ``outcome`` and supporting details from its duplicate checks, score and ``place``."""
    return ranked.selectExpr(
        "news_id",
        "slot",
        f"""CASE WHEN keeper_id IS NOT NULL THEN 'batch_duplicate' WHEN is_dup THEN 'known_duplicate'
                 WHEN relevance_score < {settings.gate} THEN 'below_gate'
                 WHEN place IS NOT NULL THEN 'published' ELSE 'not_top' END AS outcome""",
        "place",
        "if(outcome = 'known_duplicate', dup_news_id, NULL) AS dup_news_id",
        "if(outcome = 'known_duplicate', sim, NULL) AS sim",
        "keeper_id",
        "if(keeper_id IS NULL, zone, NULL) AS zone",
        "if(keeper_id IS NULL, dup_news_id, NULL) AS match_id",
        "same_event",
        *extra_columns,
    )


def closed(approvals: DataFrame, is_selected: Column, as_of: datetime) -> DataFrame:
    """Mark rows matching ``is_selected`` as published and reject the rest, so later runs don't rank them again."""
    status = when(is_selected, "published").otherwise("rejected")
    return update_with_timestamp(
        approvals,
        as_of,
        status=status,
        qa_flags=when(is_selected, col("qa_flags")).otherwise(UNSELECTED_FLAG),
    )


def compute_gate_sensitivity(
    raw_news: DataFrame, thresholds: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute the eligible article count and cutoff score for each historical slot and candidate threshold."""
    # Pre-aggregate to one row per slot and distinct score, so window size doesn't grow with the article count.
    score_counts = (
        with_slot(raw_news.filter(EVER_APPROVED), settings)
        .groupBy("slot", "relevance_score")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("slot").orderBy(desc("relevance_score"))
    )
    selected_filter = (
        f"FILTER (WHERE relevance_score >= gate AND reach - count < {settings.picks})"
    )
    eligible_count = "sum(if(relevance_score >= gate, count, 0))"
    return (
        score_counts.withColumn("reach", cumulative_count)
        .withColumn("gate", explode(lit(list(thresholds))))
        .groupBy("slot", "gate")
        .agg(
            expr("sum(count) AS candidates"),
            expr(f"{eligible_count} AS eligible"),
            expr(f"int(least({eligible_count}, {settings.picks})) AS picks"),
            expr(f"min(relevance_score) {selected_filter} AS cut_score"),
            expr(
                f"greatest(max(reach) {selected_filter} - {settings.picks}, 0) AS tied_out"
            ),
        )
    )
