"""Build Markdown documents from the published table and diff them against a site's existing documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    from_json,
    get,
    lit,
    regexp_extract,
    sha2,
    split,
    to_json,
)

from newsloom.functions import markup, text
from newsloom.operators.lifecycle import live
from newsloom.relational import first_per_key

FRONT_MATTER_COLUMNS = (
    "headline",
    "category",
    "source_name",
    "source_url",
    "image_url",
)
PATH_ERROR_EXPR = """CASE WHEN nvl(file_path, '') = '' THEN 'no_path'
                     WHEN startswith(file_path, '/') OR contains(file_path, '..') THEN 'unsafe_path' END"""


def content() -> Column:
    """Render a published row as a Markdown document with front matter."""
    return concat(
        markup.build_front_matter({name: col(name) for name in FRONT_MATTER_COLUMNS}),
        text.or_empty("summary_full"),
    )


def manifest(published: DataFrame) -> DataFrame:
    """Return each expected document's ``file_path``, ``news_id`` and content ``fingerprint``.

    If several live articles share a path, keep the latest, breaking ties by lowest ID. Content is hashed
    before deduplication, so no article text is shuffled.
    """
    content_json = to_json(array(*FRONT_MATTER_COLUMNS, text.or_empty("summary_full")))
    candidates = (
        live(published)
        .filter(f"{PATH_ERROR_EXPR} IS NULL")
        .withColumn("fingerprint", sha2(content_json, 256))
    )
    latest_per_path = first_per_key(
        candidates, ["file_path"], [desc("published_at"), "news_id"]
    )
    return latest_per_path.select("file_path", "news_id", "fingerprint")


def find_missing_documents(
    published: DataFrame, target_manifest: DataFrame
) -> DataFrame:
    """Return live articles that are missing from the `manifest`, with the ``reason``."""
    unmatched = live(published).join(
        target_manifest.select("news_id"), "news_id", "left_anti"
    )
    return unmatched.selectExpr(
        "news_id", "file_path", f"nvl({PATH_ERROR_EXPR}, 'path_taken') AS reason"
    )


def diff_manifests(
    current_manifest: DataFrame, target_manifest: DataFrame
) -> DataFrame:
    """Return each path in either manifest with its article, required ``action`` and whether its row ``differs``."""
    joined = target_manifest.join(
        current_manifest.selectExpr("file_path", "struct(news_id, fingerprint) AS old"),
        "file_path",
        "full",
    )
    return joined.selectExpr(
        "file_path",
        """CASE WHEN old IS NULL THEN 'create' WHEN fingerprint IS NULL THEN 'delete'
                WHEN fingerprint = old.fingerprint THEN 'keep' ELSE 'update' END AS action""",
        "nvl(news_id, old.news_id) AS news_id",
        "fingerprint",
        "NOT struct(news_id, fingerprint) <=> old AS differs",
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse the ``headline`` and ``body`` from each document's ``content``."""
    raw_headline = regexp_extract("content", r"\A---\nheadline: ([^\n]*)", 1)
    headline = get(
        from_json(concat(lit("["), raw_headline, lit("]")), "array<string>"), 0
    )
    body = get(split("content", "\n---\n", 2), 1)
    return documents.select("file_path", headline.alias("headline"), body.alias("body"))
