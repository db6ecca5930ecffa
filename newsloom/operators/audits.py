"""Cross-table data quality checks and metrics. The tables have no foreign keys or engine-enforced constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from newsloom.functions.times import seconds_between, week_start
from newsloom.functions.vectors import is_finite
from newsloom.operators.selection import EVER_APPROVED
from newsloom.relational import labels, salted_lookup_join, union_all
from newsloom.settings import Settings
from newsloom.sources.schemas import Table


def find_constraint_violations(
    df: DataFrame, table: Table, dimensions: int
) -> DataFrame:
    """Return a ``row_key`` and ``violation`` for each violation of the table's declared constraints."""
    checks = {f"{name}_null": isnull(name) for name in (*table.key, *table.required)}
    checks |= {
        f"bad_{name}": ~col(name).isin(*values)
        for name, values in table.allowed.items()
    }
    if "embedding" in table.columns:
        checks["bad_embedding"] = isnotnull("embedding") & ~is_finite(
            "embedding", dimensions
        )
    row_key = concat_ws("/", *table.key).alias("row_key")
    row_violations = df.select(row_key, explode(labels(**checks)).alias("violation"))

    unique_cols = {"key_repeated": row_key} | {
        f"{name}_repeated": col(name) for name in table.unique
    }
    value_map = map_from_arrays(lit(list(unique_cols)), array(*unique_cols.values()))
    values = df.select(row_key, explode(value_map).alias("violation", "value")).filter(
        "value IS NOT NULL"
    )
    duplicate_values = values.groupBy("violation", "value").count().filter("count > 1")
    unique_violations = salted_lookup_join(
        values, duplicate_values, ["violation", "value"], "row_key"
    ).filter("count > 1")
    return union_all(
        [row_violations, unique_violations.select("row_key", "violation")]
    ).distinct()


def find_table_inconsistencies(
    pool: DataFrame,
    published: DataFrame,
    archive: DataFrame,
    urls: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return a ``news_id`` and ``problem`` for each inconsistency between the four tables."""
    # Union and aggregate narrow rows to replace three outer joins with a single shuffle.
    combined = union_all(
        [
            pool.selectExpr("news_id", "status = 'published' AS marked"),
            published.selectExpr(
                "news_id",
                "(publication_status AS status, published_at, slug, category) AS article",
            ),
            archive.selectExpr("news_id", "true AS archived"),
            urls.selectExpr("news_id", "(slug, category) AS address"),
        ]
    )
    states = combined.groupBy("news_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    past_lifetime = col("article.published_at") <= settings.as_of - settings.lifetime
    problems = labels(
        article_missing="marked AND article IS NULL",
        raw_missing="article IS NOT NULL AND marked IS NULL",
        raw_not_marked="article IS NOT NULL AND NOT marked",
        overdue=expr("article.status = 'published'") & past_lifetime,
        not_archived="article.status = 'expired' AND archived IS NULL",
        archived_but_live="article.status = 'published' AND archived",
        archive_orphan="archived AND article IS NULL",
        address_orphan="address IS NOT NULL AND article IS NULL",
        address_stale="""address IS NOT NULL AND article IS NOT NULL
                         AND (address.slug = article.slug AND address.category = article.category) IS NOT TRUE""",
    )
    return states.select("news_id", explode(problems).alias("problem"))


def compute_source_funnel(
    pool: DataFrame, published: DataFrame, time_zone: str
) -> DataFrame:
    """Count the articles that reached each stage, by source and local week."""
    stage_conditions = {
        "collected": "true",
        "waiting": "status IN ('pending', 'triagem_llm')",
        "keyword_rejected": "qa_flags = 'rejected_keyword'",
        "triage_rejected": "startswith(qa_flags, 'rejected_triagem')",
        "verify_rejected": "startswith(qa_flags, 'rejected_verifica')",
        "ever_approved": EVER_APPROVED,
        "reached_site": "on_site",
    }
    return (
        pool.join(published.selectExpr("news_id", "true AS on_site"), "news_id", "left")
        .groupBy("source_name", week_start("created_at", time_zone).alias("week_start"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in stage_conditions.items()
            )
        )
        .withColumn("keyword_reject_rate", expr("keyword_rejected / collected"))
    )


def compute_stage_latency(
    pool: DataFrame, published: DataFrame, urls: DataFrame
) -> DataFrame:
    """Compute latency in seconds by source and stage. Percentiles are approximated with mergeable sketches."""
    publication_times = published.select("news_id", "published_at").join(
        urls.select("news_id", "sitemap_included_at"), "news_id", "left"
    )
    delays = pool.join(publication_times, "news_id", "left").select(
        "source_name",
        seconds_between("published_source_at", "collected_at").alias("collect"),
        seconds_between("created_at", "published_at").alias("publish"),
        seconds_between("published_at", "sitemap_included_at").alias("index"),
    )
    percentiles = "percentile_approx(delay, array(0.5, 0.9, 0.99), 1000)"
    return (
        delays.unpivot("source_name", None, "stage", "delay")
        .filter("delay IS NOT NULL")
        .groupBy("source_name", "stage")
        .agg(
            expr("count(*) AS delay_count"),
            expr("max(delay) AS max_seconds"),
            *(
                expr(f"{percentiles}[{i}] AS p{p}_seconds")
                for i, p in enumerate((50, 90, 99))
            ),
        )
    )
