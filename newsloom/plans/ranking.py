"""Reports on the ranking of approved articles and their publishing slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from newsloom.functions.times import slot_date
from newsloom.operators import selection
from newsloom.relational import with_global_row_number
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store


def approved_ranked(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all approved articles by descending relevance score, then oldest first."""
    detail_columns = (
        "relevance_score",
        "created_at",
        "source_name",
        "headline_original",
    )
    approved = selection.approved(
        Store(spark, tables_dir, settings).read("raw_news")
    ).select("news_id", *detail_columns)
    ranked = with_global_row_number(
        approved, [desc("relevance_score"), "created_at", "news_id"], "place"
    )
    return ranked.select("news_id", "place", *detail_columns)


def publish_slots(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each article to its earliest weekday morning publishing slot and compute the wait in seconds."""
    return selection.with_slot(
        Store(spark, tables_dir, settings).read("raw_news"), settings
    ).select(
        "news_id",
        "slot",
        slot_date("created_at", settings.time_zone, settings.publish_hour).alias(
            "slot_date"
        ),
        expr(
            "(unix_micros(slot) - unix_micros(created_at)) div 1000000 AS wait_seconds"
        ),
    )


def daily_top_k(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the top-k approved articles per slot that meet the relevance threshold, before deduplication."""
    store = Store(spark, tables_dir, settings)
    candidates = selection.contenders(
        store.read("raw_news"), store.read("source_registry"), settings
    )
    top_articles = selection.select_top_picks(candidates, settings)
    return top_articles.select(
        "slot", "place", "news_id", "source_name", "relevance_score", "tier"
    )
