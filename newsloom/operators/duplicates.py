"""Duplicate detection within a batch of approved articles and against published articles."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, struct, timestamp_micros

from newsloom.actions import Size, measure_size
from newsloom.bloom import bloom_prefilter
from newsloom.folders import materialize, repartition_if_small
from newsloom.functions import strict_json
from newsloom.functions.text import pad_words_for_trigrams
from newsloom.functions.times import add_duration
from newsloom.functions.vectors import is_valid_vector, packed
from newsloom.relational import (
    lookup_join,
    filter_by_keys,
    size_aware_lookup_join,
    join_wide_table,
)
from newsloom.settings import Settings
from newsloom.similarity.components import find_match_components
from newsloom.similarity.greedy import dropped_rows
from newsloom.similarity.joins import (
    QUANTIZATION_TOLERANCE,
    MatchTargets,
    best_matches,
    find_matching_pairs,
    find_pairs_quantized,
)
from newsloom.similarity.matching import MatchRule, combine_rules

MAX_BROADCAST_TEXTS = 100_000

# A block of headlines fits about this many times as many rows as a block of vectors in the same memory.
HEADLINES_PER_VECTOR = 4


@dataclass(frozen=True)
class Batch:
    """Pool articles to compare, their embeddings table, and the ``size`` of the article side of that join."""

    articles: DataFrame
    embeddings: DataFrame
    size: Size
    shrunk: dict[str, Column] | None = None

    @classmethod
    def of(cls, articles: DataFrame, embeddings: DataFrame) -> "Batch":
        size = measure_size(
            articles.selectExpr(
                "news_id", "headline_original", "relevance_score", "created_at"
            )
        )
        return cls(articles, embeddings.selectExpr("news_id", "embedding"), size)

    def without(self, excluded: DataFrame) -> "Batch":
        """Return the batch without the ``excluded`` articles. The original size is kept as an upper bound."""
        excluded_ids = self.size.send(excluded.select("news_id"))
        return replace(
            self, articles=self.articles.join(excluded_ids, "news_id", "left_anti")
        )

    def for_shuffling(self, settings: Settings, tolerance: float = 0) -> "Batch":
        """Return a batch whose vectors are `packed` at scan time if it is large enough to need a shuffle join."""
        if ("embedding", "binary") in self.embeddings.dtypes:
            return self
        return replace(
            self,
            shrunk={"embedding": packed("embedding", settings.dimensions, tolerance)},
        )

    def for_reuse(self, settings: Settings) -> "Batch":
        """Read, pack and materialize the batch's vectors once. ``has_embedding`` is true even for invalid vectors."""
        ids = self.articles.select("news_id")
        if self.size.fits:
            embeddings = filter_by_keys(self.embeddings, ids, "news_id", self.size)
        else:
            embeddings = bloom_prefilter(self.embeddings, ids, self.size.rows)
        embeddings = embeddings.selectExpr(
            "*", "embedding IS NOT NULL AS has_embedding"
        )
        materialized = materialize(
            embeddings.withColumn("embedding", packed("embedding", settings.dimensions))
        )
        return Batch(self.articles, materialized, self.size)

    def with_vectors(self, *extra_exprs: str) -> DataFrame:
        """Return each article's id, headline and nullable ``embedding``, plus narrow columns given as SQL."""
        projected = self.articles.selectExpr(
            "news_id", "headline_original", *extra_exprs
        )
        return join_wide_table(
            projected, self.embeddings, "news_id", self.size, self.shrunk
        )

    def comparable(self) -> DataFrame:
        return comparable(self.with_vectors(), "headline_original")

    def comparable_at_slot(self) -> DataFrame:
        return comparable(
            self.with_vectors("unix_micros(slot) AS at"), "headline_original", "at"
        )


def comparable(
    articles: DataFrame, headline_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Project articles to the input schema of similarity joins."""
    return to_headline_rows(
        articles, headline_col, expr("embedding AS vector"), *extra_cols
    )


def to_headline_rows(
    articles: DataFrame, headline_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Project articles for headline-only similarity joins."""
    return articles.select(
        expr("news_id AS id"),
        pad_words_for_trigrams(headline_col).alias("title"),
        *extra_cols,
    )


def to_vector_rows(
    articles: DataFrame, settings: Settings, *extra_exprs: str
) -> DataFrame:
    """Project articles with a valid vector for vector-only similarity joins."""
    valid_articles = articles.filter(is_valid_vector("embedding", settings.dimensions))
    return valid_articles.selectExpr(
        "news_id AS id", "embedding AS vector", *extra_exprs
    )


def build_match_rule(settings: Settings, **conditions: Any) -> MatchRule:
    return MatchRule(
        **conditions, dimensions=settings.dimensions, block_rows=settings.block_rows
    )


def sure_match(settings: Settings) -> MatchRule:
    return build_match_rule(
        settings, min_sim=settings.sim_high, min_trgm=settings.trgm_high
    )


def possible_match(settings: Settings, **limits: Any) -> MatchRule:
    return build_match_rule(
        settings, min_sim=settings.sim_low, min_trgm=settings.trgm_high, **limits
    )


def zone(settings: Settings) -> Column:
    """Classify a match by ``sim`` and ``trgm`` as 'high' (confident), 'gray' (needs model adjudication) or 'none'."""
    return expr(
        f"""CASE WHEN sim >= {settings.sim_high}D OR trgm >= {settings.trgm_high}D THEN 'high'
                 WHEN sim >= {settings.sim_low}D THEN 'gray' ELSE 'none' END"""
    )


def find_similar_pairs(batch: Batch, settings: Settings) -> DataFrame:
    rows = batch.for_shuffling(settings).comparable()
    quantized = (
        None
        if batch.size.fits
        else batch.for_shuffling(settings, QUANTIZATION_TOLERANCE).comparable()
    )
    return find_pairs_quantized(rows, sure_match(settings), batch.size.rows, quantized)


def find_batch_duplicates(
    batch: Batch,
    settings: Settings,
    per_slot: bool = False,
    variants: Sequence[Settings] = (),
) -> DataFrame:
    """Find articles that match a higher-ranked, retained article, with the top-ranked one as ``keeper_id``.

    With ``variants``, results for ``settings`` are ``variant`` 0, and the same comparison yields one more variant
    for each additional set of thresholds.
    """
    # Deduplication retains rows in id order, so prefix each id with a sort key: highest score first, then oldest.
    score_key = "int(99999 - relevance_score * 100)"
    time_key = f"unix_micros(created_at) + {2**62}"
    rows = batch.for_shuffling(settings).with_vectors(
        "relevance_score", "created_at", *["slot"] * per_slot
    )
    rows = rows.withColumn(
        "news_id",
        expr(f"format_string('%06d%016x %s', {score_key}, {time_key}, news_id)"),
    )
    rows = comparable(
        rows, "headline_original", *[expr("unix_micros(slot) AS group")] * per_slot
    )
    return dropped_rows(
        rows, combine_rules(*map(sure_match, (settings, *variants))), batch.size.rows
    ).selectExpr(
        "split(id, ' ', 2)[1] AS news_id",
        "split(keeper, ' ', 2)[1] AS keeper_id",
        *["variant"] * bool(variants),
    )


def cluster_stories(batch: Batch, settings: Settings) -> DataFrame:
    """Assign each article to a story, defined as a connected component of high-confidence matches."""
    rows = batch.for_shuffling(settings).comparable()
    components = find_match_components(
        rows, sure_match(settings), count=batch.size.rows
    )
    members = materialize(
        batch.articles.join(
            batch.size.send(components.toDF("news_id", "component")), "news_id", "left"
        ).selectExpr(
            "news_id",
            "source_name",
            "created_at",
            "relevance_score",
            "nvl(component, news_id) AS story",
        )
    )
    story_stats = members.groupBy("story").agg(
        expr("min(news_id) AS story_id"),
        expr("count(*) AS story_size"),
        expr("count(DISTINCT source_name) AS source_count"),
        expr("min(struct(-relevance_score, created_at, news_id)).news_id AS lead_id"),
        expr("min(created_at) AS first_seen_at"),
    )
    return size_aware_lookup_join(
        members.select("news_id", "story"), story_stats, "story", "news_id", batch.size
    ).drop("story")


def get_comparable_publications(published: DataFrame) -> DataFrame:
    """Return the live publications to deduplicate against. Rows without a vector are excluded even from headline matching."""
    return published.filter(
        "publication_status = 'published' AND embedding IS NOT NULL"
    )


def build_recent_targets(
    published: DataFrame, settings: Settings, variants: Sequence[Settings] = ()
) -> MatchTargets:
    """Build match targets from the comparable publications in the run's lookback window.

    With ``variants``, matches have a ``variant`` column as in `find_batch_duplicates`.
    """
    recent = published.filter(col("published_at") >= settings.as_of - settings.window)
    size = measure_size(recent.selectExpr("news_id", "headline"))
    rule = combine_rules(*map(possible_match, (settings, *variants)))
    return MatchTargets(
        comparable(get_comparable_publications(recent), "headline"), size, rule
    )


def find_recent_matches(
    batch: Batch, targets: MatchTargets, settings: Settings
) -> DataFrame:
    """Find each article's best match, if any, among the targets from `build_recent_targets`."""
    return with_zone(
        targets.best_for(batch.for_shuffling(settings).comparable()), settings
    )


def find_slot_matches(
    batch: Batch, published: DataFrame, settings: Settings, k: int = 1
) -> DataFrame:
    """Find each article's top ``k`` matches among the publications in the lookback window before its ``slot``."""
    min_slot, max_slot = batch.articles.selectExpr(
        "unix_micros(min(slot))", "unix_micros(max(slot))"
    ).collect()[0]
    time_range = (
        add_duration(timestamp_micros(lit(min_slot or 0)), -settings.window),
        timestamp_micros(lit(max_slot or 0)),
    )
    history = get_comparable_publications(published).filter(
        col("published_at").between(*time_range)
    )
    targets = comparable(history, "headline", expr("unix_micros(published_at) AS at"))
    rule = possible_match(settings, window=settings.window)
    return with_zone(
        best_matches(
            batch.for_shuffling(settings).comparable_at_slot(), targets, rule, k
        ),
        settings,
    )


def with_zone(matches: DataFrame, settings: Settings) -> DataFrame:
    renamed = matches.withColumnsRenamed({"id": "news_id", "match_id": "dup_news_id"})
    return renamed.drop("place").withColumn("zone", zone(settings))


def with_matches(articles: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join articles to their matches. Unmatched articles get zone 'none'."""
    return articles.join(matches, "news_id", "left").fillna({"zone": "none"})


def with_candidate_texts(
    matches: DataFrame, published: DataFrame, settings: Settings
) -> DataFrame:
    """Add the matched publication's headline and summary to rows from `find_recent_matches`."""
    recent = published.filter(col("published_at") >= settings.as_of - settings.window)
    texts = recent.selectExpr(
        "news_id AS dup_news_id", "headline AS cand_headline", "summary AS cand_summary"
    )
    return lookup_join(matches, texts, "dup_news_id", "news_id", MAX_BROADCAST_TEXTS)


def get_gray_zone_pairs(
    articles: DataFrame, matches: DataFrame, published: DataFrame, settings: Settings
) -> DataFrame:
    """Return the matches that need adjudication, with the text of both articles."""
    pairs = with_candidate_texts(matches.filter("zone = 'gray'"), published, settings)
    return pairs.join(
        articles.select("news_id", "headline_original", "summary_original"), "news_id"
    )


def get_same_event_verdicts(replies: DataFrame) -> DataFrame:
    """Collect each article's latest ``verdicts``, one per judged publication.

    Replies ingested from landing files don't identify the publication that was judged.
    """
    by_pair = replies.filter("task = 'dedup'").groupBy("news_id", "judged_id")
    latest = by_pair.agg(expr("max(struct(replied_at, reply_id, reply_text)) AS reply"))
    parsed = latest.withColumn("fields", strict_json.parse_object("reply.reply_text"))
    same_event = strict_json.get_boolean("fields", "mesmo_evento").alias("same_event")
    verdict = struct("reply.replied_at", "reply.reply_id", "judged_id", same_event)
    return parsed.groupBy("news_id").agg(collect_list(verdict).alias("verdicts"))


def resolve_duplicates(matches: DataFrame) -> DataFrame:
    """Derive ``same_event`` and ``is_dup`` from ``zone`` and ``verdicts``.

    Verdicts apply only to gray-zone matches, and those about a different publication are ignored.
    A gray-zone match without a valid verdict is treated as a duplicate.
    """
    latest_verdict = "array_max(filter(verdicts, verdict -> nvl(verdict.judged_id = dup_news_id, true))).same_event"
    return matches.withColumn(
        "same_event", expr(f"if(zone = 'gray', {latest_verdict}, NULL)")
    ).withColumn(
        "is_dup", expr("zone = 'high' OR zone = 'gray' AND same_event IS NOT FALSE")
    )


def find_headline_matches(
    pool: DataFrame, published: DataFrame, settings: Settings
) -> DataFrame:
    """Find all pairs of pool and published articles with near-duplicate headlines, excluding self-matches."""
    rule = build_match_rule(settings, min_trgm=settings.trgm_high, skip_self=True)
    rule = replace(rule, block_rows=rule.block_rows * HEADLINES_PER_VECTOR)
    targets = to_headline_rows(published, "headline")
    queries = to_headline_rows(
        repartition_if_small(pool), "headline_original", "status"
    )
    pairs = MatchTargets(targets, measure_size(targets), rule).pairs_for(
        queries, "status"
    )
    return pairs.selectExpr(
        "id AS news_id", "match_id AS published_id", "status", "trgm"
    )


def find_published_duplicates(published: DataFrame, settings: Settings) -> DataFrame:
    """Find all matching pairs of articles published within ``settings.window`` of each other."""
    rows = comparable(published, "headline", expr("unix_micros(published_at) AS at"))
    pairs = find_matching_pairs(
        rows, rows, possible_match(settings, window=settings.window, earlier_only=True)
    )
    renamed = pairs.selectExpr(
        "match_id AS earlier_id", "id AS later_id", "sim", "trgm"
    )
    return renamed.withColumn("zone", zone(settings))
