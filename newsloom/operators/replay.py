"""Replay a backlog slot by slot, deduplicating each slot against the winners of earlier slots.

The only state carried between slots is the small set of winners, so the expensive comparisons (within each slot
and against stored publications) run once for all slots. Each slot then needs a single pass over its own articles.
"""

import json
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    nullifzero,
)

from newsloom.folders import materialize, materialize_partitioned
from newsloom.operators import duplicates, selection
from newsloom.operators.duplicates import Batch
from newsloom.settings import Settings
from newsloom.similarity.joins import best_match_in_block

WINNER_COLUMNS = ("id", "title", "vector", "at", "has_embedding")

# Returns the ``verdicts`` for a slot's gray-zone matches and the corresponding ``request``, keyed by ``news_id``.
SlotJudge = Callable[[DataFrame, int], DataFrame]


class Replay:
    """State for replaying a batch of articles that have been assigned a ``slot``.

    ``candidates`` holds each article's ranking columns and stored ``verdicts``; a ``judge`` overrides the verdicts.
    Up to ``picks`` winners per slot are kept in memory, so a long backlog is replayed a few weeks at a time.
    """

    def __init__(
        self,
        batch: Batch,
        candidates: DataFrame,
        published: DataFrame,
        slot_count: int,
        settings: Settings,
        judge: SlotJudge | None = None,
    ):
        self.settings, self.judge = settings, judge
        self.rows = materialize_partitioned(
            _compare_candidates(batch, candidates, published, slot_count, settings),
            "at",
        )
        self.winners: list[pa.Table] = []
        self._prepared: dict[int, DataFrame] = {}

    def prepare_slot(self, slot_micros: int) -> None:
        """Match the next slot's articles against earlier winners, without reading source tables or assigning outcomes."""
        if slot_micros not in self._prepared:
            self._prepared[slot_micros] = materialize(
                self._matched(self.rows.filter(f"at = {slot_micros}"))
            )

    def decide_slot(self, slot_micros: int) -> tuple[DataFrame, list[str]]:
        """Select the next slot's winners and return its articles' outcomes and the winner ids."""
        self.prepare_slot(slot_micros)
        matched = self._prepared.pop(slot_micros)
        if self.judge:
            judge_input = matched.filter("keeper_id IS NULL").select(
                "news_id", "dup_news_id", "sim", "trgm", "zone"
            )
            matched = matched.drop("verdicts").join(
                self.judge(judge_input, slot_micros), "news_id", "left"
            )
        resolved = duplicates.resolve_duplicates(matched)
        ranked = selection.filter_publishable(resolved, self.settings).orderBy(
            *selection.best_first()
        )
        self.winners.append(
            ranked.limit(self.settings.picks).selectExpr(*WINNER_COLUMNS).toArrow()
        )
        winner_ids = self.winners[-1]["id"].to_pylist()
        with_rank = resolved.withColumn(
            "place", nullifzero(array_position(lit(winner_ids), col("news_id")))
        )
        return (
            selection.assign_outcomes(
                with_rank, self.settings, *(["request"] if self.judge else [])
            ),
            winner_ids,
        )

    def _matched(self, rows: DataFrame) -> DataFrame:
        """Add each row's best match and ``zone``, taking the winners of earlier slots into account."""
        best_match = "array_min(stored)"
        if any(map(len, self.winners)):
            winners = pa.concat_tables(self.winners, promote_options="default")
            replaced_ids = from_json(
                lit(json.dumps(winners["id"].to_pylist())), "array<string>"
            )
            rows = rows.withColumns(
                {"replaced": replaced_ids, "won": self._best_winner(winners)}
            )
            remaining_matches = "filter(stored, match -> NOT array_contains(replaced, match.dup_news_id))"
            winner_match = "struct(-won.strength AS weakness, won.match_id AS dup_news_id, won.sim, won.trgm)"
            best_match = f"least(array_min({remaining_matches}), if(won.match_id IS NULL, NULL, {winner_match}))"
        matched = rows.selectExpr("*", f"{best_match} AS best").selectExpr(
            *self.rows.drop("stored").columns, "best.*"
        )
        return matched.withColumn("zone", duplicates.zone(self.settings))

    def _best_winner(self, winners: pa.Table) -> Column:
        with_embedding = winners.filter(winners["has_embedding"])
        # Offset winners by one microsecond so that other articles in the same slot can't match them.
        targets = with_embedding.select(["id", "title", "vector"]).append_column(
            "at", pc.add(with_embedding["at"], 1)
        )
        rule = duplicates.possible_match(self.settings, window=self.settings.window)
        return best_match_in_block(targets, rule)


def with_winner_flag(decisions: DataFrame) -> DataFrame:
    """Add ``match_is_winner`` to replay decisions: whether the match won an earlier slot, or null if unmatched."""
    # Safe to broadcast: there are at most ``picks`` winners per weekday, regardless of article volume.
    winners = broadcast(
        decisions.filter("place IS NOT NULL").selectExpr(
            "news_id AS match_id", "slot AS won_at"
        )
    )
    is_winner = expr("if(match_id IS NULL, NULL, (won_at < slot) IS TRUE)")
    return (
        decisions.join(winners, "match_id", "left")
        .withColumn("match_is_winner", is_winner)
        .drop("won_at")
    )


def _compare_candidates(
    batch: Batch,
    candidates: DataFrame,
    published: DataFrame,
    slot_count: int,
    settings: Settings,
) -> DataFrame:
    """Add ``keeper_id`` to duplicates within a slot, and the vector and top ``stored`` matches to other candidates."""
    batch = batch.for_reuse(settings)
    slot_duplicates = materialize(
        duplicates.find_batch_duplicates(batch, settings, per_slot=True)
    )
    deduplicated = batch.without(slot_duplicates)
    # A winner replaces its own stored row. Keeping one more match than the maximum number of
    # earlier winners guarantees that the best remaining match is available.
    stored_matches = (
        duplicates.find_slot_matches(
            deduplicated, published, settings, k=settings.picks * (slot_count - 1) + 1
        )
        .groupBy("news_id")
        .agg(
            expr(
                "collect_list(struct(-strength AS weakness, dup_news_id, sim, trgm)) AS stored"
            )
        )
    )
    vectors = deduplicated.with_vectors().selectExpr(
        "news_id", "embedding AS vector", "has_embedding IS TRUE AS has_embedding"
    )
    rows = duplicates.to_headline_rows(
        candidates,
        "headline_original",
        *candidates.columns,
        expr("unix_micros(slot) AS at"),
    )
    for right_df in (slot_duplicates, stored_matches, vectors):
        rows = rows.join(right_df.hint("merge"), "news_id", "left")
    return rows.drop("headline_original")
