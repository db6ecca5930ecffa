"""Build the exact input text for each model request. Length limits are part of each model's input format."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, format_string, substring

from newsloom.functions.text import null_if_empty, or_empty, collapse_whitespace

# Maximum characters of body text for each request type.
TRIAGE_MAX_CHARS = 4000
EMBEDDING_MAX_CHARS = 700
ADJUDICATION_MAX_CHARS = 600
SUMMARY_MAX_CHARS = 10000

# Request templates, with the labels that the models expect.
TRIAGE_TEMPLATE = "TÍTULO: %s\n\nTEXTO: %s"
VERIFY_TEMPLATE = "%s\n\nCATEGORIA SUGERIDA PELA PRIMEIRA ANÁLISE: %s"
ADJUDICATION_TEMPLATE = (
    "NOTÍCIA A (candidata a publicar):\nTÍTULO: %s\nRESUMO: %s\n\n"
    "NOTÍCIA B (já publicada, mais similar):\nTÍTULO: %s\nRESUMO: %s"
)
SUMMARY_TEMPLATE = "TÍTULO: %s\nCATEGORIA: %s\n\nTEXTO: %s"


def _format_template(template: str, *columns: Column | str) -> Column:
    return format_string(template, *map(or_empty, columns))


def triage_text() -> Column:
    """Return the truncated body text for triage: the raw content, falling back to the feed summary."""
    return substring(
        coalesce(null_if_empty("raw_content"), "summary_original"), 1, TRIAGE_MAX_CHARS
    )


def summary_text() -> Column:
    """Return the truncated text to summarize: the page's ``body_text``, falling back to the feed summary."""
    return substring(coalesce("body_text", "summary_original"), 1, SUMMARY_MAX_CHARS)


def triage_request() -> Column:
    return _format_template(TRIAGE_TEMPLATE, "headline_original", triage_text())


def verify_request() -> Column:
    return _format_template(VERIFY_TEMPLATE, triage_request(), "first_category")


def adjudication_request() -> Column:
    article_summary, match_summary = (
        substring(name, 1, ADJUDICATION_MAX_CHARS)
        for name in ("summary_original", "cand_summary")
    )
    return _format_template(
        ADJUDICATION_TEMPLATE,
        "headline_original",
        article_summary,
        "cand_headline",
        match_summary,
    )


def summary_request() -> Column:
    return _format_template(
        SUMMARY_TEMPLATE, "headline_original", "primary_tag", summary_text()
    )


def embedding_input() -> Column:
    joined = concat_ws(
        " ", "headline_original", substring("summary_original", 1, EMBEDDING_MAX_CHARS)
    )
    return collapse_whitespace(joined, white_space=r"[\s\p{Z}\ufeff]")
