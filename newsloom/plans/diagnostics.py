"""Health reports on raw articles, model replies and cross-table consistency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, count, count_if, desc, expr, lit, row_number

from newsloom.folders import repartition_if_small
from newsloom.functions.vectors import is_valid_vector
from newsloom.operators import audits, replies, selection
from newsloom.plans.inputs import read_all_replies
from newsloom.relational import union_all
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.schemas import MAINTAINED_TABLES
from newsloom.sources.store import Store


def status_counts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count raw articles by status, ranked by descending count."""
    raw_news = Store(spark, tables_dir, settings).read("raw_news")
    counts = raw_news.groupBy("status").agg(count("*").alias("article_count"))
    return counts.withColumn(
        "place", row_number().over(Window.orderBy(desc("article_count"), "status"))
    )


def triage_coherence(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count articles by status and first-pass verdict, to reveal combinations that shouldn't occur."""
    raw_news = Store(spark, tables_dir, settings).read("raw_news")
    return raw_news.groupBy("status", "passed_triage").agg(
        count("*").alias("article_count")
    )


def approved_score_stats(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the count, mean and range of the approved articles' scores."""
    return selection.approved(
        Store(spark, tables_dir, settings).read("raw_news")
    ).selectExpr(
        "count(*) AS approved_count",
        "CAST(avg(CAST(relevance_score AS decimal(15,12))) AS decimal(5,1)) AS avg_score",
        "max(relevance_score) AS max_score",
        "min(relevance_score) AS min_score",
    )


def embedding_coverage(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count published articles with an embedding, and recent live ones that deduplication skips for lacking one."""
    in_window = col("published_at") >= settings.as_of - settings.window
    return (
        Store(spark, tables_dir, settings)
        .read("published_news")
        .agg(
            expr("count(*) AS total"),
            expr("count(embedding) AS with_embedding"),
            count_if(is_valid_vector("embedding", settings.dimensions)).alias("usable"),
            count_if(
                expr("publication_status = 'published' AND embedding IS NULL")
                & in_window
            ).alias("blind_spots"),
        )
    )


def recall_gap(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    size: int = 50,
) -> DataFrame:
    """List the latest rejected articles flagged for review, so an editor can recover false negatives."""
    newest_first = [desc("created_at"), asc("news_id")]
    flagged = (
        Store(spark, tables_dir, settings)
        .read("raw_news")
        .filter(col("qa_flags").contains("REVISAR"))
    )
    rank = row_number().over(Window.orderBy(newest_first)).alias("place")
    latest = flagged.orderBy(newest_first).limit(size)
    return latest.select(
        "news_id", rank, "created_at", "source_name", "headline_original", "qa_flags"
    )


def source_funnel(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the weekly funnel for each source, from collection through both filtering stages to publication."""
    store = Store(spark, tables_dir, settings)
    return audits.compute_source_funnel(
        store.read("raw_news"), store.read("published_news"), settings.time_zone
    )


def stage_latency_approx(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the collection, publication and sitemap inclusion latency for each source."""
    store = Store(spark, tables_dir, settings)
    return audits.compute_stage_latency(
        *map(store.read, ("raw_news", "published_news", "sitemap_urls"))
    )


def model_reply_quality(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count retries, unparseable replies and replies missing their required field, by task and day."""
    return replies.daily_quality(
        repartition_if_small(
            read_all_replies(Store(spark, tables_dir, settings), settings)
        )
    )


def cross_table_audit(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find articles that are inconsistent across the raw, published, archive and sitemap tables."""
    store = Store(spark, tables_dir, settings)
    tables = map(
        store.read, ("raw_news", "published_news", "expired_news", "sitemap_urls")
    )
    return audits.find_table_inconsistencies(*tables, settings)


def table_constraints(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stored rows that violate their table's key, unique, not-null, status or vector constraints."""
    store = Store(spark, tables_dir, settings)
    return union_all(
        audits.find_constraint_violations(
            store.read(name), table, settings.dimensions
        ).select(lit(name).alias("table_name"), "row_key", "violation")
        for name, table in MAINTAINED_TABLES.items()
    )
