"""Plans for running and tuning the keyword filter. The term lists are configured in ``Settings``."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.folders import materialize, repartition_if_small
from newsloom.operators import keywords
from newsloom.relational import update_with_timestamp, with_membership_flag
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store


def keyword_sieve(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the keyword filter to pending articles and return each one's status and matched blocklist terms."""
    store = Store(spark, tables_dir, settings)
    pending = store.read("raw_news").filter("status = 'pending'")
    filter_results = materialize(keywords.sieve(pending, settings.blocked_terms))
    store.upsert("raw_news", update_with_timestamp(filter_results, settings.as_of))
    return filter_results.select("news_id", "status", "qa_flags", "matched_terms")


def keyword_requeue(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Requeue keyword-rejected articles for triage if they no longer match the blocklist.

    Returns the status of every article in ``raw_news``.
    """
    store = Store(spark, tables_dir, settings)
    requeued = store.upsert(
        "raw_news", keywords.requeued(store.read("raw_news"), settings)
    )
    articles = with_membership_flag(store.read("raw_news"), requeued, "requeued")
    return articles.select(
        "news_id", "requeued", "status", "qa_flags", "passed_triage", "updated_at"
    )


def keyword_audit(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the articles that match each current or former blocklist term, and how many of them were relevant."""
    articles = repartition_if_small(Store(spark, tables_dir, settings).read("raw_news"))
    return keywords.term_audit(articles, settings.blocked_terms, settings.former_terms)


def blocklist_candidates(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest blocklist terms by finding headline words whose articles the model almost always rejects."""
    return keywords.blocklist_candidates(
        repartition_if_small(Store(spark, tables_dir, settings).read("raw_news"))
    )
