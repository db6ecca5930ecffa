"""Page text extraction, summarization and Markdown export for approved articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsloom.operators import editorial, requests, selection
from newsloom.plans.inputs import read_all_replies
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store


def page_extract(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the preview image and plain text from each article's latest ingested page."""
    pages = Store(spark, tables_dir, settings).read("article_pages")
    return editorial.extract_pages(editorial.get_latest_pages(pages))


def summary_requests(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a summarization request for each approved article that meets the relevance threshold."""
    store = Store(spark, tables_dir, settings)
    articles = selection.above_gate(
        selection.approved(store.read("raw_news")), settings
    )
    origin_sql = "CASE WHEN body_text IS NOT NULL THEN 'page' WHEN summary_original != '' THEN 'feed' ELSE 'none' END"
    return editorial.with_pages(articles, store.read("article_pages")).select(
        "news_id",
        expr(origin_sql).alias("origin"),
        requests.summary_request().alias("request"),
    )


def summarize_extractive(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each approved article using its leading sentences, up to the editorial length limit."""
    store = Store(spark, tables_dir, settings)
    articles = editorial.with_pages(
        selection.approved(store.read("raw_news")), store.read("article_pages")
    )
    return editorial.extractive_summaries(articles).select(
        "news_id", "summary_full", "too_short"
    )


def summary_parse(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse summary replies into editorial columns for approved articles, falling back to the feed text."""
    store = Store(spark, tables_dir, settings)
    articles = editorial.with_summaries(
        selection.approved(store.read("raw_news")), read_all_replies(store, settings)
    )
    return articles.select(
        "news_id", "parsed", "headline", "summary", "summary_full", "category"
    )


def summary_audit(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check model-generated summaries for length, hedged endings and numbers not found in the source text."""
    store = Store(spark, tables_dir, settings)
    articles = editorial.with_pages(
        selection.approved(store.read("raw_news")), store.read("article_pages")
    )
    summaries = editorial.with_summaries(
        articles, read_all_replies(store, settings)
    ).filter("parsed")
    audited = editorial.audit_summaries(summaries)
    return audited.select(
        "news_id", "char_count", "length_ok", "hedged", "unsupported_numbers", "passes"
    )


def markdown_documents(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export approved articles that meet the relevance threshold as Markdown with unique slugs.

    Paths and contents are written to the ``markdown_export`` table to avoid creating many small files.
    Each run overwrites the table and returns its rows.
    """
    store = Store(spark, tables_dir, settings)
    articles = selection.above_gate(
        selection.approved(store.read("raw_news")), settings
    )
    pages = store.read("article_pages")
    published = store.read("published_news")
    documents = editorial.documents(
        articles, read_all_replies(store, settings), pages, published
    )
    return store.replace("markdown_export", documents)
