"""Column expressions for parsing HTML and generating XML, YAML and slugs."""

import html
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substring,
    to_json,
    transform,
    when,
)

from newsloom.functions.text import fold_case_and_accents, or_empty

# XML's five predefined entities; the ampersand comes first to avoid double escaping.
XML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&apos;"),
)

# The most common HTML character references, and a pattern matching the possible start of any other reference.
COMMON_REFERENCES = (*XML_ESCAPES, ("'", "&#39;"), ("\xa0", "&nbsp;"))
_OTHER_REFERENCE = (
    rf"&(?!{'|'.join(reference[1:] for _, reference in COMMON_REFERENCES)})[#\w]"
)

# Characters that JSON leaves unescaped but YAML forbids or treats as line breaks.
YAML_UNSAFE = r"[\x7f-\x9f\u2028\u2029\ufeff\ufffe\uffff]"

# Possessive quantifiers keep these patterns from backtracking or recursing on long pages.
_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_TAG = rf"<[a-zA-Z/!?]{_TAG_REST}"
_HIDDEN_CONTENT = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_TAG_NAME_END}.*?(?:</\1\s*+>|\z)"
)
_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))"""
_OG_IMAGE = (
    r"""[\s"'/](?i:property)\s*+=\s*+(?:"og:image"|'og:image'|og:image(?=\s|/?>))"""
)
_CLOSED_ENTITY = re.compile(r"&#?\w+;")


def strip_hidden_content(page: Column | str) -> Column:
    """Remove comments, scripts and styles from an HTML page."""
    return regexp_replace(page, _HIDDEN_CONTENT, "")


def extract_og_image(page: Column | str) -> Column:
    """Extract the content attribute of a page's first og:image meta tag, without decoding entities."""
    meta_tags = regexp_extract_all(
        page, lit(rf"(?i)<meta{_TAG_NAME_END}{_TAG_REST}"), 0
    )
    og_image_tag = get(F.filter(meta_tags, lambda tag: tag.rlike(_OG_IMAGE)), 0)
    content_pattern = rf"""(?i)[\s"'/]content{_ATTRIBUTE_VALUE}"""
    return regexp_replace(
        regexp_extract(og_image_tag, content_pattern, 0), content_pattern, "$1$2$3"
    )


def extract_main_text(page: str) -> Column:
    """Extract the text of the first article element, falling back to the body and then the whole page.

    Entities are not decoded.
    """
    main_html = col(page)
    for tag_name in ("body", "article"):
        open_tag_pattern = rf"(?is)<{tag_name}{_TAG_NAME_END}"
        inner_html = regexp_extract(
            page, rf"{open_tag_pattern}{_TAG_REST}(.*?)(?:</{tag_name}\s*+>|\z)", 1
        )
        main_html = when(col(page).rlike(open_tag_pattern), inner_html).otherwise(
            main_html
        )
    return regexp_replace(main_html, _TAG, " ")


def decode_entities(text: Column | str, in_attribute: bool = False) -> Column:
    """Decode one level of HTML entities. Spark has no entity table, so texts with uncommon ones fall back to a UDF.

    With ``in_attribute``, only semicolon-terminated entities are decoded, which keeps '?a=1&copy=2' intact.
    """

    def decode(value: str) -> str:
        if in_attribute:
            return _CLOSED_ENTITY.sub(lambda entity: html.unescape(entity[0]), value)
        return html.unescape(value)

    @arrow_udf("string")
    def decode_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [value and decode(value) for value in values.to_pylist()], values.type
        )

    # Python refuses to parse integers with thousands of digits, and numbers that large aren't valid code points.
    fallback_text = when(
        rlike(text, lit(_OTHER_REFERENCE)),
        regexp_replace(text, r"&#\d{100,}+", "&#xFFFD"),
    )
    for character, reference in reversed(COMMON_REFERENCES):
        text = replace(text, lit(reference), lit(character))
    return coalesce(decode_udf(fallback_text), text)


def escape_xml(text: Column | str) -> Column:
    for character, entity in XML_ESCAPES:
        text = replace(text, lit(character), lit(entity))
    return text


def build_front_matter(fields: Mapping[str, Column]) -> Column:
    """Build a YAML front matter block delimited by '---' lines, escaped so that any value round-trips exactly."""
    lines = [lit("---")]
    for name, value in fields.items():
        json_value = regexp_extract(to_json(array(value)), r"(?s)\A\[(.*)\]\z", 1)
        lines.append(concat(lit(f"{name}: "), json_value))
    segments = split(
        concat_ws("\n", *lines, lit("---\n")), f"(?={YAML_UNSAFE})|(?<={YAML_UNSAFE})"
    )

    def escape_unsafe(segment: Column) -> Column:
        return when(
            segment.rlike(YAML_UNSAFE), format_string("\\u%04x", F.ascii(segment))
        ).otherwise(segment)

    return array_join(transform(segments, escape_unsafe), "")


def slugify(text: Column | str, max_length: int) -> Column:
    """Build a slug of up to ``max_length`` lowercase ASCII letters, digits and single inner hyphens; may be empty."""
    hyphenated = regexp_replace(
        fold_case_and_accents(or_empty(text)), "[^a-z0-9]+", "-"
    )
    return btrim(substring(hyphenated, 1, max_length), lit("-"))
