"""Build documents from approved articles: page text, summary, slug and Markdown."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from newsloom.actions import Size, measure_size
from newsloom.folders import repartition_if_small
from newsloom.functions import markup, strict_json, text
from newsloom.operators import replies as model_replies
from newsloom.operators.requests import summary_text
from newsloom.relational import filter_by_keys, update_with_timestamp
from newsloom.settings import CATEGORIES

SUMMARY_MIN, SUMMARY_MAX = 1000, 1500

# Hedging phrases accepted in a summary's last paragraph, which interprets the event.
HEDGE_PHRASES = ("pode indicar", "tende a", "sinaliza")

# Hedged closing sentence of an offline summary, by category. None of them introduces a name or a number.
IMPLICATIONS = {
    "insolvencia": "O processo pode indicar perdas para credores e oferta de ativos nos próximos meses.",
    "reestruturacao": "A negociação pode indicar pressão sobre o caixa e novos ajustes na dívida.",
    "desinvestimento": "A venda pode indicar foco no negócio principal ou necessidade de caixa.",
    "ma": "A operação pode indicar mais consolidação no setor.",
    "emissao": "A emissão pode indicar busca por prazos mais longos ou por recursos para investir.",
    "captacao": "A captação pode indicar planos de expansão ou reforço do balanço.",
    "governanca": "A mudança pode indicar um novo equilíbrio entre os acionistas.",
    "liquidez": "A medida pode indicar cautela com os compromissos de curto prazo.",
}
DEFAULT_IMPLICATION = (
    "O caso pode indicar novos desdobramentos para as empresas envolvidas."
)

FRONT_MATTER_COLUMNS = (
    "news_id",
    "headline",
    "summary",
    "category",
    "slug",
    "source_name",
    "source_url",
    "image_url",
)
MAX_SLUG_LENGTH = 200
VALID_SLUG_PATTERN = r"\A[a-z0-9]++(?:-[a-z0-9]++)*+\z"


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successfully fetched page for each article."""
    successful = pages.filter("http_status = 200 AND html IS NOT NULL")
    latest = successful.groupBy("news_id").agg(
        expr("max(struct(fetched_at, fetch_id, html)) AS page")
    )
    return latest.select("news_id", "page.fetch_id", "page.html")


def extract_pages(latest_pages: DataFrame) -> DataFrame:
    """Extract the preview image and plain text from `get_latest_pages` output."""
    visible = repartition_if_small(latest_pages).select(
        "news_id", "fetch_id", markup.strip_hidden_content("html").alias("page")
    )
    extracted = visible.withColumns(
        {
            "image": markup.extract_og_image("page"),
            "body": markup.extract_main_text("page"),
        }
    )
    image = markup.decode_entities(text.strip_whitespace("image"), in_attribute=True)
    decoded = extracted.withColumns(
        {
            "image": image,
            "body": text.collapse_whitespace(markup.decode_entities("body")),
        }
    )
    return decoded.selectExpr(
        "news_id",
        "fetch_id",
        "nullif(image, '') AS image_url",
        "nullif(body, '') AS body_text",
    )


def with_pages(
    articles: DataFrame, pages: DataFrame, size: Size | None = None
) -> DataFrame:
    """Add ``body_text`` and use the page's image where available. Only pages of the given articles are parsed."""
    extracted = extract_pages(
        filter_by_keys(get_latest_pages(pages), articles, "news_id", size)
    )
    page_content = extracted.selectExpr(
        "news_id", "body_text", "image_url AS page_image"
    )
    joined = articles.join(page_content, "news_id", "left")
    return joined.withColumn("image_url", coalesce("page_image", "image_url")).drop(
        "page_image"
    )


def extractive_summaries(articles: DataFrame) -> DataFrame:
    """Add ``summary_full`` from the leading sentences of the page text, falling back to the feed summary."""
    with_source = articles.withColumn(
        "source_text",
        coalesce("body_text", text.collapse_whitespace("summary_original")),
    )
    summary = text.null_if_empty(text.truncate_to_sentences("source_text", SUMMARY_MAX))
    return (
        with_source.withColumn("summary_full", summary)
        .withColumn(
            "too_short",
            expr(f"summary_full IS NULL OR length(summary_full) < {SUMMARY_MIN}"),
        )
        .drop("source_text")
    )


def summary_source() -> Column:
    """Return the text to summarize with whitespace collapsed, or an empty string if there is none."""
    return text.collapse_whitespace(text.or_empty(summary_text()))


def hedged_summaries(articles: DataFrame) -> DataFrame:
    """Add ``summary_full`` from the source's leading sentences, followed by a paragraph with a hedged implication.

    If whole sentences don't reach the minimum length and more text is available, the next sentence is
    truncated at a word boundary. Short sources aren't padded, and empty sources yield null.
    """
    by_category = (
        when(col("primary_tag") == category, implication)
        for category, implication in IMPLICATIONS.items()
    )
    closing = concat(lit("\n\n"), coalesce(*by_category, lit(DEFAULT_IMPLICATION)))
    max_length, min_length = (
        limit - length("closing") for limit in (SUMMARY_MAX, SUMMARY_MIN)
    )
    truncations = {
        "sentences": text.truncate_to_sentences("source", max_length),
        "words": concat(
            regexp_replace(left("source", max_length), " [^ ]*+$", ""), lit("…")
        ),
        "letters": concat(
            regexp_replace(left("source", max_length - 1), "[0-9.,]++$", ""), lit("…")
        ),
    }
    at_sentence_end = col("sentences").rlike("[.!?]$") & expr(
        "startswith(source, sentences || ' ')"
    )
    excerpt = (
        when(
            expr("sentences = source")
            | at_sentence_end & (length("sentences") >= min_length),
            col("sentences"),
        )
        .when(length("words").between(min_length, max_length), col("words"))
        .otherwise(col("letters"))
    )
    drafts = articles.withColumns(
        {"source": summary_source(), "closing": closing}
    ).withColumns(truncations)
    summary = when(col("source") != "", concat(excerpt, "closing"))
    return drafts.withColumn("summary_full", summary).drop(
        "source", "closing", *truncations
    )


def with_summaries(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the editorial columns from each article's latest summary reply, falling back to the feed."""
    model_summaries = model_replies.latest(replies, "summary").select(
        "news_id",
        text.strip_whitespace(strict_json.string("fields", "resumo")).alias("written"),
        strict_json.string("fields", "categoria").alias("confirmed"),
    )
    enriched = articles.join(model_summaries, "news_id", "left").selectExpr(
        "*",
        "(written != '') IS TRUE AS parsed",
        "coalesce(headline_original, '') AS headline",
        "if(parsed, written, summary_original) AS summary_full",
        f"if(parsed AND confirmed IN {CATEGORIES}, confirmed, primary_tag) AS category",
    )
    return enriched.withColumn(
        "summary", text.extract_first_sentence("summary_full")
    ).drop("written", "confirmed")


def audit_summaries(articles: DataFrame) -> DataFrame:
    """Check each ``summary_full`` for length, a hedged ending and numbers that don't appear in its source."""

    def extract_numbers(column: Column | str) -> Column:
        return regexp_extract_all(column, lit(r"\d++(?:[.,]\d++)*+"), 0)

    source_numbers = extract_numbers(
        concat_ws(" ", "headline_original", summary_text())
    )
    with_checks = articles.withColumns(
        {
            "char_count": length("summary_full"),
            "length_ok": length("summary_full").between(SUMMARY_MIN, SUMMARY_MAX),
            "hedged": substring_index("summary_full", "\n", -1).rlike(
                f"(?i){'|'.join(HEDGE_PHRASES)}"
            ),
            "unsupported_numbers": array_size(
                array_except(extract_numbers("summary_full"), source_numbers)
            ),
        }
    )
    return with_checks.withColumn(
        "passes", expr("(length_ok AND hedged AND unsupported_numbers = 0) IS TRUE")
    )


def assign_unique_slugs(
    articles: DataFrame, published: DataFrame, size: Size
) -> DataFrame:
    """Return a unique ``slug`` for each ``news_id``. ``size`` is the size of the article ids alone.

    A previously published article keeps its slug if it is well formed, so its URL stays valid. Otherwise
    the slug is the headline plus a prefix of the id's hash, or the full hash in the rare case of a collision.
    """
    size = size._replace(bytes=size.bytes + MAX_SLUG_LENGTH * size.rows)
    existing = filter_by_keys(published, articles, "news_id", size)
    maybe_broadcast = size.send
    digest = sha2("news_id", 256)
    is_valid_slug = col("slug").rlike(VALID_SLUG_PATTERN) & (
        length("slug") <= MAX_SLUG_LENGTH
    )
    proposed = (
        articles.select(
            "news_id",
            text.null_if_empty(markup.slugify("headline_original", 60)).alias("stem"),
        )
        .join(
            maybe_broadcast(
                existing.select(
                    "news_id", when(is_valid_slug, col("slug")).alias("slug")
                )
            ),
            "news_id",
            "left",
        )
        .withColumn(
            "slug", coalesce("slug", concat_ws("-", "stem", substring(digest, 1, 20)))
        )
    )
    slug_matches = filter_by_keys(published, proposed, "slug", size)
    slug_owners = slug_matches.groupBy("slug").agg(
        expr("array(min(news_id), max(news_id)) AS holders")
    )
    has_collision = expr("holders != array(news_id, news_id)")
    slug = when(has_collision, concat_ws("-", "stem", digest)).otherwise(col("slug"))
    return maybe_broadcast(
        proposed.join(maybe_broadcast(slug_owners), "slug", "left").select(
            "news_id", slug.alias("slug")
        )
    )


def documents(
    articles: DataFrame,
    replies: DataFrame,
    pages: DataFrame,
    published: DataFrame,
    size: Size | None = None,
) -> DataFrame:
    """Add the editorial columns, ``slug``, ``file_path`` and Markdown ``content`` to articles."""
    size = size or measure_size(articles.select("news_id"))
    enriched = with_summaries(with_pages(articles, pages, size), replies)
    enriched = enriched.join(assign_unique_slugs(articles, published, size), "news_id")
    folder = coalesce(text.null_if_empty(markup.slugify("category", 60)), lit("geral"))
    content = concat(
        markup.build_front_matter({name: col(name) for name in FRONT_MATTER_COLUMNS}),
        text.or_empty("summary_full"),
    )
    return enriched.withColumns(
        {
            "file_path": format_string("news/%s/%s.md", folder, "slug"),
            "content": content,
        }
    )


def build_published_rows(
    docs: DataFrame, embeddings: DataFrame, published: DataFrame, as_of: datetime
) -> DataFrame:
    """Convert `documents` output to live published rows, with embeddings and ``published_at`` set to ``slot``."""
    existing = published.select("news_id", "created_at", "expired_at")
    rows = (
        docs.drop("created_at")
        .join(existing, "news_id", "left")
        .join(embeddings, "news_id", "left")
    )
    created_at = coalesce("created_at", lit(as_of))
    return update_with_timestamp(
        rows,
        as_of,
        publication_status="published",
        published_at=col("slot"),
        created_at=created_at,
    )
