"""Validate and merge external writes to the published table. Incoming values are string-encoded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
)

from newsloom.actions import Size, measure_size
from newsloom.folders import repartition_if_small
from newsloom.functions.times import parse_iso_8601
from newsloom.functions.vectors import is_finite, parse_vector
from newsloom.relational import labels, filter_by_keys, top_k_per_key, union_all
from newsloom.sources.schemas import TABLES

PUBLICATION_STATUSES = TABLES["published_news"].allowed["publication_status"]
CLAIM_KEY = ["violation", "value"]


def measure_key_size(writes: DataFrame) -> Size:
    """Measure the size of a batch's keys, for use when filtering the ledger and published table by those keys."""
    return measure_size(writes.select("write_id", "news_id", "slug", "source_url"))


def filter_new_writes(incoming: DataFrame, ledger: DataFrame, size: Size) -> DataFrame:
    """Deduplicate writes by ``write_id`` and drop those already in the ledger."""
    processed = filter_by_keys(ledger, incoming, "write_id", size)
    return incoming.dropDuplicates(["write_id"]).join(
        processed, "write_id", "left_anti"
    )


def with_violations(
    writes: DataFrame,
    published: DataFrame,
    ledger: DataFrame,
    dimensions: int,
    size: Size,
) -> DataFrame:
    """Add the parsed ``vector`` and any constraint ``violations`` to each write from `filter_new_writes`.

    ``ledger`` holds the previously validated writes, as returned by `build_ledger_entries`.
    """
    row_violations = labels(
        news_id_null="news_id IS NULL",
        headline_null="headline IS NULL",
        bad_status=f"(publication_status IN {PUBLICATION_STATUSES}) IS NOT TRUE",
        bad_published_at=parse_iso_8601("published_at").isNull(),
        bad_embedding=isnotnull("embedding") & ~is_finite("vector", dimensions),
    )
    return (
        repartition_if_small(writes)
        .withColumn("vector", parse_vector("embedding"))
        .withColumn("violations", row_violations)
        .join(
            _find_unique_conflicts(writes, published, ledger, size), "write_id", "left"
        )
        .withColumn("violations", expr("violations || coalesce(taken, array())"))
        .drop("taken")
    )


def _explode_claims(
    df: DataFrame, slug_column: str, url_column: str, *extra_exprs: str
) -> DataFrame:
    stack_expr = f"stack(2, 'slug_taken', {slug_column}, 'source_url_taken', {url_column}) AS (violation, value)"
    return df.selectExpr(stack_expr, "news_id", *extra_exprs).filter(
        "value IS NOT NULL AND news_id IS NOT NULL"
    )


def _find_unique_conflicts(
    writes: DataFrame, published: DataFrame, ledger: DataFrame, size: Size
) -> DataFrame:
    """Find writes whose slug or source URL was already claimed by another article.

    Only the first article to claim a value may use it, and only until a second article claims it. The first
    two claims per value therefore decide every write, which avoids a self-join of writes that share a value.
    """
    new_claims = _explode_claims(
        writes, "slug", "source_url", "struct(sent_at, write_id) AS turn"
    )
    existing_claims = union_all(
        [
            _explode_claims(published, "slug", "source_url"),
            _explode_claims(ledger, "slug", "source_url"),
            _explode_claims(ledger, "stored_slug", "stored_source_url"),
        ]
    )
    existing_claims = filter_by_keys(
        existing_claims, new_claims, CLAIM_KEY, Size(2 * size.rows, 2 * size.bytes)
    )
    min_sort_key = expr("struct(timestamp(NULL) AS sent_at, bigint(NULL) AS write_id)")
    claims = new_claims.unionByName(existing_claims.withColumn("turn", min_sort_key))
    first_claims = claims.groupBy(*CLAIM_KEY, "news_id").agg(
        F.min("turn").alias("turn")
    )
    owners = (
        top_k_per_key(first_claims, CLAIM_KEY, ["turn", "news_id"], 2)
        .groupBy(CLAIM_KEY)
        .agg(
            expr("min_by(news_id, place) AS news_id"),
            expr("max(if(place = 2, turn, NULL)) AS contested_from"),
            expr("true AS owns"),
        )
    )
    conflicts = new_claims.join(owners, [*CLAIM_KEY, "news_id"], "left").filter(
        "owns IS NULL OR turn > contested_from"
    )
    return conflicts.groupBy("turn.write_id").agg(
        array_sort(collect_set("violation")).alias("taken")
    )


def build_ledger_entries(
    validated: DataFrame, writes: DataFrame, published: DataFrame, size: Size
) -> DataFrame:
    """Add the stored slug and source URL that each write would overwrite, so they stay reserved for the article.

    The raw ``embedding`` string is kept only for rejected writes.
    """
    stored = published.selectExpr(
        "news_id", "slug AS stored_slug", "source_url AS stored_source_url"
    )
    entries = validated.withColumn(
        "embedding", expr("if(size(violations) > 0, embedding, NULL)")
    )
    return entries.join(
        size.send(filter_by_keys(stored, writes, "news_id", size)), "news_id", "left"
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("size(violations) = 0")


def merge_ledger_entries(
    entries: DataFrame, ledger: DataFrame, published: DataFrame, size: Size
) -> DataFrame:
    """Build the rows to upsert into the published table from a subset of ledger entries.

    An article's latest accepted write overwrites every column it contains, including with nulls. A
    late-arriving write is ignored if a newer one has been accepted.
    """
    history = (
        filter_by_keys(accepted(ledger), entries, "news_id", size)
        .groupBy("news_id")
        .agg(
            expr("max(struct(sent_at, write_id)).write_id AS write_id"),
            expr("min(sent_at) AS first_sent_at"),
        )
    )
    stored = filter_by_keys(published, entries, "news_id", size).select(
        "news_id", "created_at", "expired_at"
    )
    latest_writes = accepted(entries).join(size.send(history), ["news_id", "write_id"])
    return latest_writes.join(size.send(stored), "news_id", "left").withColumns(
        {
            "published_at": parse_iso_8601("published_at"),
            "embedding": col("vector"),
            "created_at": coalesce("created_at", "first_sent_at"),
            "updated_at": col("sent_at"),
        }
    )
