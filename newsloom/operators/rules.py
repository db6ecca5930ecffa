"""Keyword rules for triage, scoring and adjudication without a language model."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    arrays_overlap,
    coalesce,
    concat_ws,
    expr,
    isnull,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from newsloom.functions.text import (
    STOP_WORDS,
    WHITE_SPACE,
    WORD,
    fold_case_and_accents,
    find_matching_terms,
    or_empty,
    word_array,
    words,
)
from newsloom.operators.requests import triage_text

# Keywords for each event category, highest priority first.
EVENT_TERMS = {
    "insolvencia": (
        "recuperacao judicial",
        "falencia",
        "intervencao",
        "liquidacao",
        "default",
    ),
    "reestruturacao": ("renegociacao", "alongamento", "turnaround", "waiver", "dip"),
    "desinvestimento": ("venda",),
    "ma": ("aquisicao", "fusao", "joint venture"),
    "emissao": ("debentures", "bonds", "cri", "cra"),
    "captacao": ("ipo", "follow on", "aporte", "aumento de capital"),
    "governanca": ("cisao", "opa", "acordo de acionistas", "fechamento de capital"),
    "liquidez": ("linha de credito", "liquidez"),
}

# Keywords that indicate roundups, interviews, previews, analyst recommendations and unconfirmed plans.
EXCLUDED_TERMS = (
    "agenda",
    "radar",
    "destaques",
    "entrevista",
    "previa",
    "trimestral",
    "recomendacao",
    "estuda",
    "planeja",
)

# Keywords that indicate previews and intentions. A match caps the core score.
TENTATIVE_TERMS = (
    "previa",
    "trimestral",
    "entrevista",
    "quer",
    "planeja",
    "busca",
    "estuda",
)
TENTATIVE_CORE_SCORE_CAP = 40

# Relevance of each event category to the core editorial topic, financial distress.
CORE_SCORES = {
    "insolvencia": 95,
    "reestruturacao": 90,
    "desinvestimento": 75,
    "ma": 70,
    "emissao": 50,
    "captacao": 50,
    "governanca": 45,
    "liquidez": 45,
}
UNCATEGORIZED_CORE_SCORE = 15

# Base-10 exponent for each magnitude suffix of a monetary amount.
MAGNITUDE_EXPONENTS = {
    "mil": 3,
    "mi": 6,
    "milhao": 6,
    "milhoes": 6,
    "bi": 9,
    "bilhao": 9,
    "bilhoes": 9,
}

# Score bands as (min score, max score, min exponent, max exponent), where exponents are log10 of the BRL amount.
SCORE_BANDS = ((85, 100, 9, 11), (60, 84, 8, 9), (30, 59, 7, 8), (0, 29, 0, 7))

# Courts, regulators, places and currencies, which are capitalized but are not parties to the event.
PARTY_STOPWORDS = (
    "justica",
    "juiz",
    "tribunal",
    "stf",
    "stj",
    "cvm",
    "cade",
    "bc",
    "governo",
    "brasil",
    "r",
    "us",
)

_AMOUNT_MENTION_PATTERN = (
    rf"[Rr]\${WHITE_SPACE}*[\d.,]+(?:{WHITE_SPACE}*[MmBb][\p{{L}}\p{{M}}\p{{N}}]*)?"
)
_NUMBER_PATTERN = r"\d+(?:\.\d{3})*(?:,\d+)?"
_AMOUNT_PATTERN = rf"r\${WHITE_SPACE}*({_NUMBER_PATTERN}(?:{WHITE_SPACE}*(?:{'|'.join(MAGNITUDE_EXPONENTS)})(?!{WORD}))?)"


@dataclass(frozen=True)
class TriageRules:
    """Triage keywords in `newsloom.functions.text.find_matching_terms` format. ``events`` is in priority order."""

    events: Mapping[str, tuple[str, ...]] = field(default_factory=EVENT_TERMS.copy)
    excluded: tuple[str, ...] = EXCLUDED_TERMS
    home_country: tuple[str, ...] = ("brasil*",)

    @property
    def event_terms(self) -> list[str]:
        return [term for terms in self.events.values() for term in terms]


DEFAULT_RULES = TriageRules()


def _contains_any(terms_col: str, terms: tuple[str, ...]) -> Column:
    return arrays_overlap(terms_col, lit(list(terms)).cast("array<string>"))


def _match_category(terms_col: str, rules: TriageRules) -> Column:
    return coalesce(
        *(
            when(_contains_any(terms_col, terms), category)
            for category, terms in rules.events.items()
        )
    )


def _map_lookup(mapping: Mapping[str, int], key: Column | str) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def classify(articles: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Add ``category`` and ``verdict``, based on the same text that a model would receive."""
    text = concat_ws(" ", "headline_original", triage_text())
    verdict = (
        when(isnull("category"), "no_event")
        .when(_contains_any("terms", rules.excluded), "excluded")
        .when(_contains_any("terms", rules.home_country), "relevant")
        .otherwise("no_brazil_link")
    )
    return (
        articles.withColumn(
            "terms",
            find_matching_terms(
                [*rules.event_terms, *rules.excluded, *rules.home_country], text
            ),
        )
        .withColumn("category", _match_category("terms", rules))
        .withColumn("verdict", verdict)
        .drop("terms")
    )


def extract_max_amount(*texts: Column | str) -> Column:
    """Extract the largest BRL amount, formatted like 'R$ 1.234,5 milhões', or null if there is none."""

    def parse_amount(amount: Column) -> Column:
        mantissa = translate(regexp_extract(amount, _NUMBER_PATTERN, 0), ",.", ".")
        exponent = zeroifnull(
            _map_lookup(MAGNITUDE_EXPONENTS, regexp_extract(amount, "[a-z]+", 0))
        )
        return concat_ws("e", mantissa, exponent).cast("double")

    mentions = regexp_extract_all(
        concat_ws("|", *texts), lit(_AMOUNT_MENTION_PATTERN), 0
    )
    amounts = regexp_extract_all(
        fold_case_and_accents(array_join(mentions, "|")), lit(_AMOUNT_PATTERN), 1
    )
    return array_max(transform(amounts, parse_amount))


def _materiality_score(amount_col: str) -> Column:
    """Score an amount by interpolating on a log scale within its score band."""
    when_clauses = (
        f"WHEN {amount_col} >= 1e{min_exp} THEN"
        f" int(least({low} + {high - low} * (log10({amount_col}) - {min_exp}) / {max_exp - min_exp}, {high}))"
        for low, high, min_exp, max_exp in SCORE_BANDS
    )
    return expr(f"CASE {' '.join(when_clauses)} ELSE 0 END")


def _score_band(score_col: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {score_col} >= {low} THEN '{low}-{high}'"
        for low, high, _, _ in SCORE_BANDS
    )
    return expr(f"CASE {when_clauses} END")


def score(
    articles: DataFrame,
    category_col: str,
    texts: tuple[str, ...] = ("headline_original", "summary_original"),
) -> DataFrame:
    """Score core relevance from ``category_col`` and materiality from the largest amount in the ``texts`` columns."""
    with_features = articles.withColumns(
        {
            "amount": extract_max_amount(*texts),
            "capped": size(find_matching_terms(TENTATIVE_TERMS, *texts)) > 0,
            "score_core": coalesce(
                _map_lookup(CORE_SCORES, category_col), lit(UNCATEGORIZED_CORE_SCORE)
            ),
        }
    )
    return with_features.withColumn(
        "score_materiality", _materiality_score("amount")
    ).withColumns(
        {
            "materiality_band": _score_band("score_materiality"),
            "core_band": _score_band("score_core"),
            "score_core": expr(
                f"if(capped, least(score_core, {TENTATIVE_CORE_SCORE_CAP}), score_core)"
            ),
        }
    )


def _extract_party_names(
    headline_col: str, summary_col: str, rules: TriageRules
) -> Column:
    """Extract party names from a headline: capitalized words of any length, with case and accents normalized.

    The first word is always capitalized, so when other names are present it counts only if it starts a
    multi-word name or is also capitalized in the summary.
    """
    stop_words = word_array([*STOP_WORDS, *PARTY_STOPWORDS, *rules.event_terms])

    def extract_capitalized(text: Column) -> Column:
        tokens = regexp_extract_all(
            text, lit(r"(?<![\p{L}\p{M}\p{N}])\p{Lu}[\p{L}\p{M}\p{N}]*"), 0
        )
        return array_except(words(array_join(tokens, " ")), stop_words)

    headline_names = extract_capitalized(or_empty(headline_col))
    summary_names = extract_capitalized(or_empty(summary_col))
    unambiguous_names = extract_capitalized(
        regexp_replace(or_empty(headline_col), r"(?U)\A\W*+\w++(?!\s+\p{Lu})", "")
    )
    confirmed_names = array_union(
        unambiguous_names, array_intersect(headline_names, summary_names)
    )
    return when(size(unambiguous_names) > 0, confirmed_names).otherwise(headline_names)


def adjudicate(pairs: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Add ``same_event``: whether an article and its closest published match report the same event.

    ``same_parties`` is true if most names in either headline appear in the other article's text.
    ``same_act`` is true unless their keywords map to different categories. Both must hold.
    """
    article_cols = ("headline_original", "summary_original")
    match_cols = ("cand_headline", "cand_summary")
    features = {
        "own_names": _extract_party_names(*article_cols, rules),
        "other_names": _extract_party_names(*match_cols, rules),
        "own_words": words(concat_ws(" ", *article_cols)),
        "other_words": words(concat_ws(" ", *match_cols)),
        "own_terms": find_matching_terms(rules.event_terms, *article_cols),
        "other_terms": find_matching_terms(rules.event_terms, *match_cols),
    }
    name_overlap = """greatest(try_divide(size(array_intersect(own_names, other_words)), size(own_names)),
                            try_divide(size(array_intersect(other_names, own_words)), size(other_names)), 0)"""
    same_category = coalesce(
        _match_category("own_terms", rules) == _match_category("other_terms", rules),
        lit(True),
    )
    return (
        pairs.withColumns(features)
        .withColumns(
            {"same_parties": expr(f"{name_overlap} > 0.5"), "same_act": same_category}
        )
        .withColumn("same_event", expr("same_parties AND same_act"))
        .drop(*features)
    )
