"""Language identification for documents and pages by Bayesian fusion of text and metadata.

    P(language | evidence) is proportional to P(text | language) * P(declared | language) * P(language | address)

The text likelihood comes from a byte trigram model. The other two factors are estimated from the corpus itself,
using each row's text-only probabilities as soft counts (votes). The address prior is smoothed hierarchically:
a host backs off to its domain, a domain to its suffix, and a suffix to the corpus and its country's language.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from newsloom.folders import materialize
from newsloom.llm.corpus import identity, in_small_batches, joined, coalesce_to_empty
from newsloom.llm.texts import (
    build_byte_mask,
    iter_chunks,
    flatten_to_bytes,
    wrap_texts,
)
from newsloom.relational import salted_lookup_join

UNKNOWN_LANGUAGE = "und"
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
UNSEEN_SHARE = 0.02
PRIOR_WEIGHT = 10.0
HINT_RELIABILITY = 0.8
MIN_CONFIDENCE = 0.5
COMMON_LABELS = 200
COMMON_LABEL_ROWS = 10
COMMON_LABEL_SHARE = 0.001
SPACE_BYTE = ord(" ")
# Two-letter ISO 639-1 language codes.
ISO_LANGUAGES = """aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz
    ee el en eo es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu
    ja jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd
    ne ng nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st
    su sv sw ta te tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu""".split()
# Country-code top-level domains, keyed by their predominant language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at ch de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log-likelihoods of each trigram bucket. The last language is always `UNKNOWN_LANGUAGE`."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's likelihoods, normalized to sum to 1. Texts without letters get 1 for `UNKNOWN_LANGUAGE`."""
        buckets, offsets = _hash_trigrams(texts)
        has_trigrams = np.diff(offsets) > 0
        scores = np.full((len(texts), len(self.languages)), -np.inf)
        scores[:, -1] = 0
        for language_idx, log_probs in enumerate(self.log_likelihoods):
            # Each byte appears in three trigrams, so divide by 3 to count its evidence once.
            scores[has_trigrams, language_idx] = (
                np.add.reduceat(log_probs.take(buckets), offsets[:-1][has_trigrams]) / 3
            )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte of a lower-cased word together with its neighbours, and the texts' offsets."""
    data, offsets = flatten_to_bytes(wrap_texts(pc.utf8_lower(texts), " ", " "))
    byte_values = np.arange(256, dtype=np.uint32)
    data = np.where(
        build_byte_mask(ascii_lowercase) | (byte_values > 127), byte_values, SPACE_BYTE
    ).take(data)
    centres = np.flatnonzero(data[1:-1] != SPACE_BYTE)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).take(centres)
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(
        np.intp
    ), np.searchsorted(centres, offsets)


@in_small_batches
def fit_text_model(
    labelled: DataFrame, label: str = "lang", known: Collection[str] | None = None
) -> TrigramModel:
    """Fit a trigram model on the ``text`` of rows whose label is one of the ``known`` languages.

    ``known`` defaults to `ISO_LANGUAGES` plus any other frequent label. All remaining labels, including null and
    empty ones, are ignored, which limits the model to a few hundred languages however noisy the labels are.
    Labels such as ``pt``, ``PT`` and ``pt-BR`` are normalized to one language. `UNKNOWN_LANGUAGE` has a uniform
    trigram distribution, so it scores highest for texts that fit no labelled language.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in iter_chunks(batches):
            for language in chunk["language"].unique().to_pylist():
                buckets, _ = _hash_trigrams(
                    chunk["text"].filter(pc.equal(chunk["language"], language))
                )
                totals[language] = totals.get(language, 0) + np.bincount(
                    buckets, minlength=NUM_BUCKETS
                )
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": total[seen],
                }
            )

    texts = labelled.select(
        _primary_subtag(col(label)).alias("language"), coalesce_to_empty()
    )
    known = [*ISO_LANGUAGES, *_find_frequent_labels(texts)] if known is None else known
    texts = texts.filter(
        col("language").isin(sorted(set(known) - {"", UNKNOWN_LANGUAGE}))
    )
    partial_counts = texts.mapInArrow(
        count_trigrams, "language string, bucket long, count long"
    )
    labels, buckets, totals = (
        partial_counts.groupBy("language", "bucket").sum("count").toArrow().columns
    )
    languages = sorted(labels.unique().to_pylist())
    probs = np.zeros((len(languages) + 1, NUM_BUCKETS))
    probs[
        pc.index_in(labels, pa.array(languages, labels.type)).to_numpy(),
        buckets.to_numpy(),
    ] = totals.to_numpy()
    probs[-1] = 1
    probs /= probs.sum(axis=1, keepdims=True)
    return TrigramModel(
        (*languages, UNKNOWN_LANGUAGE),
        np.log((1 - UNSEEN_SHARE) * probs + UNSEEN_SHARE / NUM_BUCKETS, dtype="f4"),
    )


def _find_frequent_labels(texts: DataFrame) -> list[str]:
    counts = texts.filter("language != ''").groupBy("language").count()
    top_labels = counts.orderBy(desc("count"), "language").take(COMMON_LABELS)
    min_count = max(
        COMMON_LABEL_ROWS, COMMON_LABEL_SHARE * sum(count for _, count in top_labels)
    )
    return [label for label, count in top_labels if count >= min_count]


def _primary_subtag(tag: Column | None) -> Column:
    """Lowercase a language tag and strip its region and script subtags."""
    return regexp_extract(lower(lit(tag).cast("string")), r"[\p{L}\p{N}]+", 0)


def extract_declared_language(html: Column) -> Column:
    """Return the language declared by a page's ``html`` element or Content-Language meta tag, or null."""
    attr_regex = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    meta_regex = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, regex, 1), lit(""))
                for regex in (attr_regex, meta_regex)
            )
        )
    )


@in_small_batches
def identify_languages(
    rows: DataFrame,
    model: TrigramModel,
    key: Column,
    address: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``key``, ``language``, ``confidence``, ``text_language`` and ``accepted`` for each input row.

    ``address`` is a URL, host or source name, and ``declared`` is a language tag such as ``pt-BR``. Each is
    ignored when null or empty. ``text_language`` is the prediction from the text alone. A row is accepted
    if its language is known with at least ``min_confidence``. Texts that are null, empty or have no letters
    get `UNKNOWN_LANGUAGE`. Ties are broken alphabetically. Duplicate rows each contribute a vote.
    """
    languages = lit(list(model.languages))
    tag = _primary_subtag(declared)
    declared_idx = when(
        tag != "", pmod(array_position(languages, tag) - 1, len(model.languages))
    )
    host = regexp_extract(
        lower(lit(address).cast("string")),
        r"^\s*(?:[a-z]+://)?(?:[^/@]*@)?([^/:?#\s]*)",
        1,
    )
    features = rows.select(
        key, nullif(host, lit("")), declared_idx, coalesce_to_empty()
    ).toDF("key", "host", "claim", "text")
    evidence = materialize(_with_likelihoods(features, model))

    corpus_prior, declared_likelihoods = _estimate_corpus_rates(
        evidence, len(model.languages)
    )
    with_priors = salted_lookup_join(
        evidence,
        _compute_host_priors(evidence, model.languages, corpus_prior),
        ["host"],
        "key",
    )
    prior = coalesce(
        _smooth_vote_shares(col("host_votes"), col("votes"), col("host_base")),
        _array_literal(corpus_prior),
    )
    odds = _elementwise_product(col("votes"), prior)
    odds = when(col("claim").isNull(), odds).otherwise(
        _elementwise_product(odds, get(_array_literal(declared_likelihoods), "claim"))
    )

    def argmax_language(values: str) -> Column:
        return get(languages, array_position(values, array_max(values)) - 1)

    predictions = with_priors.withColumn("odds", odds).select(
        "key",
        argmax_language("odds").alias("language"),
        F.round(array_max("odds") / _array_sum(col("odds")), 6).alias("confidence"),
        argmax_language("votes").alias("text_language"),
    )
    return predictions.withColumn(
        "accepted",
        (col("language") != UNKNOWN_LANGUAGE) & (col("confidence") >= min_confidence),
    )


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the documents that `identify_languages` accepts, optionally restricted to ``languages``.

    A model fitted without labels cannot distinguish languages. In that case, unless ``languages`` is given,
    only texts without letters are dropped, including null and empty ones.
    """
    if languages is None and model.languages == (UNKNOWN_LANGUAGE,):
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(docs, model, identity(), address)
    is_allowed = col("accepted") & col("language").isin(
        list(model.languages if languages is None else languages)
    )
    return joined(
        docs, predictions.filter(~is_allowed).selectExpr("key AS identity"), "left_anti"
    )


def _with_likelihoods(features: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace the ``text`` column with ``votes``, its normalized per-language likelihoods."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            votes = pa.FixedSizeListArray.from_arrays(
                model.likelihoods(chunk["text"]).ravel(), len(model.languages)
            )
            yield chunk.drop_columns("text").append_column(
                "votes", votes.cast(pa.list_(pa.float64()))
            )

    return features.mapInArrow(
        score_batches, f"{features.drop('text').schema.toDDL()}, votes array<double>"
    )


def _estimate_corpus_rates(
    evidence: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus-wide P(language) and the P(declared | language) matrix, one row per declared language."""
    votes = {
        declared: np.array(total)
        for declared, total in evidence.groupBy("claim")
        .agg(_sum_votes(num_languages))
        .collect()
    }
    corpus_counts = sum(votes.values(), np.ones(num_languages))
    declared_counts = PRIOR_WEIGHT * (
        HINT_RELIABILITY * np.eye(num_languages)
        + (1 - HINT_RELIABILITY) / num_languages
    )
    declared_counts += [
        votes.get(declared, np.zeros(num_languages))
        for declared in range(num_languages)
    ]
    return corpus_counts / corpus_counts.sum(), declared_counts / declared_counts.sum(
        axis=0
    )


def _compute_host_priors(
    evidence: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and ``host_base``, the prior derived from its domain and suffix.

    Each level excludes the votes of the child it is smoothing, so no row is counted twice or informs its own prior.
    """
    votes = _sum_votes(len(languages))
    domain = regexp_extract(
        "host",
        r"[^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]*)?$",
        0,
    )
    suffix = regexp_extract("domain", r"\.([a-z]{2,3})$", 1)
    hosts = materialize(
        evidence.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(votes)
        .withColumn("domain", domain)
    )
    domains = hosts.groupBy("domain").agg(votes).withColumn("suffix", suffix)
    # Safe to broadcast: suffixes have two or three letters, so there are fewer than 20,000.
    suffixes = broadcast(
        domains.groupBy("suffix").agg(votes).toDF("suffix", "suffix_votes")
    )

    suffix_base = _array_literal(corpus_prior)
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in COUNTRY_SUFFIXES:
            country_prior = _array_literal(
                HINT_RELIABILITY * one_hot + (1 - HINT_RELIABILITY) * corpus_prior
            )
            suffix_base = when(
                col("suffix").isin(COUNTRY_SUFFIXES[language].split()), country_prior
            ).otherwise(suffix_base)
    domain_base = _smooth_vote_shares(
        col("suffix_votes"), col("votes"), suffix_base
    ).alias("domain_base")
    domains = domains.join(suffixes, "suffix").select(
        "domain", col("votes").alias("domain_votes"), domain_base
    )
    host_base = _smooth_vote_shares(
        col("domain_votes"), col("votes"), col("domain_base")
    ).alias("host_base")
    hosts = salted_lookup_join(hosts, domains, ["domain"], "host")
    return hosts.select("host", col("votes").alias("host_votes"), host_base)


def _smooth_vote_shares(
    group_votes: Column, member_votes: Column, base: Column
) -> Column:
    """Return a group's leave-one-out vote shares, smoothed towards ``base`` with a Dirichlet prior."""
    other_votes = zip_with(
        group_votes, member_votes, lambda total, part: greatest(total - part, lit(0.0))
    )
    counts = zip_with(
        other_votes, base, lambda count, share: count + PRIOR_WEIGHT * share
    )
    return aggregate(
        counts,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(counts, lambda n: n / total),
    )


def _sum_votes(num_languages: int) -> Column:
    return array(
        *(F.sum(col("votes")[language_idx]) for language_idx in range(num_languages))
    ).alias("votes")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _elementwise_product(a: Column, b: Column) -> Column:
    return zip_with(a, b, lambda x, y: x * y)


def _array_literal(values: np.ndarray) -> Column:
    """Convert a NumPy array to a literal array column, nested if it has multiple dimensions."""
    if values.ndim > 1:
        return array(*map(_array_literal, values))
    return expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")
