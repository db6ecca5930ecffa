"""Column expressions for text normalization, tokenization, term matching, sentence splitting and trigrams."""

import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    try_divide,
    when,
)

WORD = r"[\p{L}\p{N}]+"
NON_WORD = r"[^\p{L}\p{N}]+"
WHITE_SPACE = r"[\s\x85\p{Z}]"

# Portuguese articles, prepositions, conjunctions and pronouns, lowercased and without accents.
STOP_WORDS = tuple(
    """a ao aos apos as ate com como da das de do dos e ela ele em entre mais mas na nas no nos o os ou para pela
    pelas pelo pelos por que se sem seu seus sob sobre sua suas um uma""".split()
)


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def word_array(terms: Sequence[str]) -> Column:
    """Build a constant array column of the words in ``terms``."""
    return split(lit(" ".join(terms)), " ")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often ``func`` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def collapse_whitespace(text: Column | str, white_space: str = WHITE_SPACE) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""
    return trim(regexp_replace(text, f"{white_space}+", " "))


def _strip_accents(text: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text)
        if unicodedata.category(c)[0] != "M"
    )


@cache
def _accent_table() -> tuple[str, str]:
    """Build the ``F.translate`` arguments that map lowercase or caseless precomposed letters to their base letters."""
    letters = (
        c for c in map(chr, range(0xC0, 0x3100)) if c.isalpha() and c == c.lower()
    )
    base_by_letter = {
        c: base for c in letters if (base := _strip_accents(c)) != c and len(base) == 1
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase text and strip its accents, whether composed or decomposed."""
    return translate(regexp_replace(lower(text), r"\p{M}+", ""), *_accent_table())


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words, in order. Null yields an empty array."""
    return regexp_extract_all(fold_case_and_accents(or_empty(text)), lit(WORD), 0)


def _normalize_search_term(term: str) -> str:
    tokens = "".join(
        c if c.isalnum() else " " for c in _strip_accents(term.lower())
    ).split()
    if not tokens:
        raise ValueError(f"the term {term!r} has no letters or digits")
    return " " + " ".join(tokens) + ("" if term.endswith("*") else " ")


def find_matching_terms(terms: Sequence[str], *texts: Column | str) -> Column:
    """Return the ``terms`` that occur as whole, consecutive words within any one text, preserving their order.

    Matching ignores case, accents and word separators. A term ending in ``*`` is a prefix match.
    Each text is normalized only once, so a long term list costs little more than a short one.
    """
    terms = list(dict.fromkeys(terms))
    original_terms = lit(terms).cast("array<string>")
    normalized_terms = split(lit("|".join(map(_normalize_search_term, terms))), r"\|")
    padded_texts = (concat_ws(" ", lit(""), text, lit("")) for text in texts)
    normalized_text = concat(
        *(
            regexp_replace(fold_case_and_accents(text), NON_WORD, " ")
            for text in padded_texts
        )
    )
    return evaluate_once(
        normalized_text,
        lambda x: F.filter(
            original_terms, lambda _, i: contains(x, get(normalized_terms, i))
        ),
    )


def extract_first_sentence(text: Column | str) -> Column:
    """Return the text through the first '.', '!' or '?' followed by a space or newline, or all of it if there is none."""
    return get(split(text, r"(?<=[.!?])[ \n]", 2), 0)


def truncate_to_sentences(text: Column | str, max_length: Column | int) -> Column:
    """Truncate text at the last sentence boundary within ``max_length`` characters, or mid-sentence if there is none."""
    whole_sentences = regexp_extract(
        substring(text, 1, max_length + 1), r"(?s)\A.*[.!?](?= )", 0
    )
    truncated = substring(text, 1, max_length)
    return when(
        length(text) > max_length, coalesce(null_if_empty(whole_sentences), truncated)
    ).otherwise(truncated)


def pad_words_for_trigrams(headline: Column | str) -> Column:
    """Lowercase a headline's words and pad them with two spaces before each and one after the last, keeping accents.

    The headline's trigrams are the three-character substrings of the result that don't end in two spaces.
    """
    tokens = regexp_extract_all(lower(or_empty(headline)), lit(WORD), 0)
    return concat(lit("  "), array_join(tokens, "  "), lit(" "))


def trigrams(headline: Column | str) -> Column:
    return array_distinct(
        regexp_extract_all(pad_words_for_trigrams(headline), lit("(?=(.(?!  )..))."), 1)
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays treated as sets; 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(array_union(left, right))), lit(0.0)
    )
