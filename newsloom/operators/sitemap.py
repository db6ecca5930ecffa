"""Maintain and audit the sitemap URL table and the sitemap run log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

from newsloom.actions import Size, measure_size
from newsloom.functions.times import add_duration
from newsloom.operators.lifecycle import live
from newsloom.relational import (
    filter_by_keys,
    update_with_timestamp,
    union_all,
    with_running_max,
)
from newsloom.settings import Settings

IS_GENERATION_RUN = "run_type IN ('sync_on_publish', 'reconcile_expired')"
COMMITTED_RUN_EXPR = (
    "if(committed, struct(ran_at, id, url_count, xml_hash, robots_hash), NULL)"
)


def is_indexable(as_of: datetime) -> Column:
    """Return a predicate for URLs that belong in the sitemap."""
    return expr("status = 'published' AND is_indexable") & (col("expires_at") > as_of)


def filter_indexable(urls: DataFrame, as_of: datetime) -> DataFrame:
    return urls.filter(is_indexable(as_of))


def stamp_indexable(urls: DataFrame, column: str, as_of: datetime) -> DataFrame:
    """Return the indexable URLs with ``column`` set to the run timestamp."""
    return update_with_timestamp(
        filter_indexable(urls, as_of), as_of, **{column: as_of}
    )


def register_urls(
    urls: DataFrame, articles: DataFrame, settings: Settings, size: Size | None = None
) -> DataFrame:
    """Build URL rows to upsert for live articles, with an ``action`` of inserted, updated or refused.

    A URL is immutable after first publication; only its timestamps are updated. A new URL is refused if it
    already exists or is assigned to a lower ID. ``is_current`` marks rows that are already up to date.
    """
    url = concat(lit(f"{settings.base_url}/noticias/"), "category", lit("/"), "slug")
    eligible = live(articles).filter("slug IS NOT NULL AND category IS NOT NULL")
    keys = eligible.select("news_id", url.alias("url"))
    size = size or measure_size(keys)
    existing_urls, urls = (
        filter_by_keys(urls, keys, key, size) for key in ("url", "news_id")
    )
    new_keys = keys.join(urls, "news_id", "left_anti")
    inserts = (
        new_keys.groupBy("url")
        .agg(F.min("news_id").alias("news_id"))
        .join(existing_urls, "url", "left_anti")
    )

    timestamps = {
        "published_at": col("published_at"),
        "lastmod": col("published_at"),
        "expires_at": add_duration("published_at", settings.lifetime),
    }
    article = struct(
        url.alias("url"),
        "slug",
        "category",
        *(column.alias(name) for name, column in timestamps.items()),
    )
    joined = (
        eligible.select("news_id", article.alias("article"))
        .join(urls, "news_id", "left")
        .join(inserts.selectExpr("news_id", "'inserted' AS action"), "news_id", "left")
    )
    return update_with_timestamp(
        joined,
        settings.as_of,
        action=expr("if(url IS NULL, coalesce(action, 'refused'), 'updated')"),
        **{
            name: coalesce(name, f"article.{name}")
            for name in ("url", "slug", "category")
        },
        status=expr("coalesce(status, 'published')"),
        is_indexable=expr("coalesce(is_indexable, true)"),
        **{name: col(f"article.{name}") for name in timestamps},
        is_current=expr(
            " AND ".join(f"{name} <=> article.{name}" for name in timestamps)
        ),
        created_at=coalesce("created_at", lit(settings.as_of)),
    ).drop("article")


def hidden(urls: DataFrame, articles: DataFrame, as_of: datetime) -> DataFrame:
    """Mark the given articles' URLs as non-indexable. `close_expired_urls` updates their status later."""
    return update_with_timestamp(
        urls.join(articles.select("news_id"), "news_id", "left_semi"),
        as_of,
        is_indexable=False,
    )


def close_expired_urls(
    urls: DataFrame, published: DataFrame, as_of: datetime
) -> DataFrame:
    """Expire published URLs that have reached ``expires_at`` or whose article has expired, adding a ``reason``."""
    expired = published.filter("publication_status = 'expired'").selectExpr(
        "news_id", "'article_expired' AS reason"
    )
    reason = when(col("expires_at") <= as_of, "overdue").otherwise(col("reason"))
    active_urls = (
        urls.filter("status = 'published'")
        .join(expired, "news_id", "left")
        .withColumn("reason", reason)
    )
    return update_with_timestamp(
        active_urls.filter("reason IS NOT NULL"),
        as_of,
        status="expired",
        is_indexable=False,
    )


def summarize_log(log: DataFrame) -> DataFrame:
    """Return one row with the latest generation, commit and submission, and whether a new submission is due."""
    submitted_run_expr = "if(run_type = 'gsc_submit' AND gsc_submitted_at IS NOT NULL, struct(ran_at, id, xml_hash), NULL)"
    latest = log.selectExpr(
        f"max(ran_at) FILTER (WHERE {IS_GENERATION_RUN}) AS last_generated_at",
        f"max({COMMITTED_RUN_EXPR}) AS committed",
        f"max({submitted_run_expr}) AS submitted",
        "max(gsc_submitted_at) AS last_submitted_at",
        "zeroifnull(max(id)) + 1 AS next_id",
    )
    return latest.selectExpr(
        "last_generated_at",
        "committed.url_count AS last_url_count",
        "committed.xml_hash AS last_xml_hash",
        "committed.robots_hash AS last_robots_hash",
        "last_submitted_at",
        "submitted.xml_hash AS submitted_xml_hash",
        "committed.xml_hash IS NOT NULL AND NOT committed.xml_hash <=> submitted.xml_hash AS needs_submit",
        "next_id",
    )


def status(
    log: DataFrame, urls: DataFrame, published: DataFrame, as_of: datetime
) -> DataFrame:
    """Extend `summarize_log` with the counts of indexable URLs and live articles, and their difference."""
    metrics = union_all(
        [
            summarize_log(log),
            filter_indexable(urls, as_of).selectExpr("count(*) AS indexable"),
            live(published).selectExpr("count(*) AS live"),
        ]
    )
    summary = metrics.selectExpr(
        *(f"max({name}) AS {name}" for name in metrics.columns)
    )
    return summary.withColumn("divergence", expr("live - indexable"))


def divergence(urls: DataFrame, published: DataFrame, as_of: datetime) -> DataFrame:
    """Return articles that are live but not indexable (``delta`` 1) or the reverse (-1), with the ``cause``."""
    joined = published.select("news_id", "publication_status").join(
        urls, "news_id", "full"
    )
    flagged = joined.withColumn("listed", is_indexable(as_of))
    return flagged.selectExpr(
        "news_id",
        "int(publication_status <=> 'published') - int(listed IS TRUE) AS delta",
        """CASE WHEN delta < 0 THEN if(publication_status IS NULL, 'no_article', 'article_expired')
                WHEN url IS NULL THEN 'no_address' WHEN status != 'published' THEN 'address_closed'
                WHEN NOT is_indexable THEN 'hidden' ELSE 'overdue' END AS cause""",
        "url",
    ).filter("delta != 0")


def audit_log(log: DataFrame) -> DataFrame:
    """Compare each generation run's hashes with the previous commit to detect missed or unnecessary commits."""
    runs = log.filter(f"committed OR {IS_GENERATION_RUN}").drop("error_message")
    runs = with_running_max(
        runs, ["ran_at", "id"], expr(COMMITTED_RUN_EXPR), "previous"
    )
    return runs.filter(IS_GENERATION_RUN).selectExpr(
        "id",
        "previous.id AS previous_id",
        "if(xml_hash IS NULL, NULL, NOT xml_hash <=> previous.xml_hash) AS xml_changed",
        "if(robots_hash IS NULL, NULL, NOT robots_hash <=> previous.robots_hash) AS robots_changed",
        """CASE WHEN xml_changed IS NULL THEN 'no_hash'
                WHEN xml_changed OR robots_changed THEN if(committed, 'committed', 'missed_commit')
                ELSE if(committed, 'needless_commit', 'unchanged') END AS verdict""",
    )
