"""Task-level matching: find the matching pairs among the rows of one tile."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.functions.times import MICROSECOND
from newsloom.functions.vectors import (
    all_quantized,
    as_codes,
    as_matrix,
    quantization_errors,
    iter_cache_slices,
)
from newsloom.settings import Settings
from newsloom.similarity.scores import (
    CosineSimilarity,
    JaccardSimilarity,
    SimilarityMeasure,
)

# Values of the ``side`` column. In a block that is compared with itself, every row is on both sides.
LEFT, RIGHT, BOTH = range(3)

STRIP_ROWS = 512

# A score this far above a threshold is a match regardless of floating-point summation order.
CERTAIN_MATCH_MARGIN = 1e-9


@dataclass(frozen=True)
class MatchRule:
    """Match criteria for a left and a right row: either measure reaches its threshold, and all constraints hold.

    Attributes:
        min_sim: Minimum cosine similarity; None to ignore vectors.
        min_trgm: Minimum headline trigram similarity; None to ignore headlines.
        window: The right row's ``at`` must be at most this long before the left row's, and not after it.
        earlier_only: Within the window, the right row must strictly precede the left row by ``at``, then ``id``.
        skip_self: Exclude pairs of rows with the same id.
        dimensions: Expected vector length; vectors of any other length have no cosine similarity.
        block_rows: Maximum average number of rows per side of a tile. Affects performance, never the result.
        variants: Threshold pairs merged by `combine_rules`. Best matches and dropped rows are then computed for
            each pair and tagged with its index as ``variant``.
    """

    min_sim: float | None = None
    min_trgm: float | None = None
    window: timedelta | None = None
    earlier_only: bool = False
    skip_self: bool = False
    dimensions: int = Settings.dimensions
    block_rows: int = Settings.block_rows
    variants: tuple[tuple[float, float], ...] = ()


def combine_rules(rule: MatchRule, *others: MatchRule) -> MatchRule:
    """Merge rules that differ only in their two thresholds, so that rows are compared once for all of them."""
    if not others:
        return rule
    variants = tuple((r.min_sim, r.min_trgm) for r in (rule, *others))
    min_sim, min_trgm = map(min, zip(*variants))
    return replace(rule, min_sim=min_sim, min_trgm=min_trgm, variants=variants)


class Matches(NamedTuple):
    """Row indices and scores of a tile's matches, sorted by left and then right index. A missing score is NaN."""

    left: np.ndarray
    right: np.ndarray
    sim: np.ndarray
    trgm: np.ndarray

    def take(self, selector: np.ndarray) -> "Matches":
        return self._make(values[selector] for values in self)


class Block:
    """Rows sorted by time and id, decoded for comparison with a ``partner`` block or with each other."""

    def __init__(self, rows: pa.Table, rule: MatchRule, partner: "Block | None" = None):
        columns = rows.column_names
        order = pc.sort_indices(
            rows, [(name, "ascending") for name in ("at", "id") if name in columns]
        )
        self.rows = rows.select([name for name in columns if name != "vector"]).take(
            order
        )
        self.errors = np.zeros(len(rows))
        self.cosines = None
        self.jaccards = None
        if rule.min_sim is not None:
            is_quantized = all_quantized(rows["vector"], rule.dimensions)
            decode, dtype = (
                (as_codes, np.int8) if is_quantized else (as_matrix, np.float32)
            )
            matrix = np.empty((len(rows), rule.dimensions), dtype)
            positions = np.argsort(order)
            for chunk in iter_cache_slices(len(rows)):
                vectors = rows["vector"][chunk].combine_chunks()
                matrix[positions[chunk]] = decode(vectors, rule.dimensions)
                self.errors[positions[chunk]] = quantization_errors(
                    vectors, rule.dimensions
                )
            self.cosines = CosineSimilarity(matrix, partner and partner.cosines)
        if rule.min_trgm is not None:
            self.jaccards = JaccardSimilarity(
                self.rows["title"].to_pylist(), partner and partner.jaccards
            )

    def sure_matches(self, i: np.ndarray, j: np.ndarray, rule: MatchRule) -> np.ndarray:
        """Return a mask of the given pairs within this block that are certain to match.

        Trigrams missing from the partner block don't count as shared.
        """
        matched = np.zeros(len(i), bool)
        for measure, threshold in (
            (self.jaccards, rule.min_trgm),
            (self.cosines, rule.min_sim),
        ):
            if measure:
                self_measure = measure.facing(measure)
                for chunk in iter_cache_slices(len(i)):
                    matched[chunk] |= (
                        self_measure.of_few(i[chunk], j[chunk])
                        >= threshold + CERTAIN_MATCH_MARGIN
                    )
        return matched

    def cell_mates(self, other: "Block") -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices in this block and in ``other`` for each cell that occurs in both."""
        return [
            (rows, other._members[cell])
            for cell, rows in self._members.items()
            if cell in other._members
        ]

    @cached_property
    def _members(self) -> dict[int, np.ndarray]:
        cell_lists = self.rows["cells"].combine_chunks()
        cells = cell_lists.flatten().to_numpy()
        order = np.argsort(cells, kind="stable")
        cell_ids, starts, sizes = np.unique(
            cells[order], return_index=True, return_counts=True
        )
        rows = cell_lists.value_parent_indices().to_numpy()[order]
        return {
            cell: rows[start:stop]
            for cell, start, stop in np.c_[cell_ids, starts, starts + sizes].tolist()
        }


class Tile:
    """The rows that one task compares: a left and a right block, or a single block with itself.

    Rows are indexed consecutively across the blocks. One block must be the other's partner.
    If vectors have quantization ``errors``, a pair matches when its true cosine could reach the threshold.
    """

    def __init__(self, left: Block, right: Block, rule: MatchRule):
        self.blocks = blocks = [left] if right is left else [left, right]
        self.rule = rule
        self.cosines = left.cosines and left.cosines.facing(right.cosines)
        self.jaccards = left.jaccards and left.jaccards.facing(right.jaccards)
        self.rows = pa.concat_tables(
            (block.rows for block in blocks), promote_options="permissive"
        )
        self.errors = np.concatenate([block.errors for block in blocks])
        self.ids = self.rows["id"].combine_chunks()
        self.id_ranks = (
            pc.rank(self.ids, tiebreaker="dense").to_numpy().astype(np.int64) - 1
        )
        self.cell_mates = (
            left.cell_mates(right) if "cells" in self.rows.column_names else None
        )
        self.split = split = len(self.ids) - len(right.rows)

        # Left row i is compared with the rows in the half-open range [first[i], last[i]).
        if right is left:
            self.first, self.last = np.zeros(len(self.ids), int), np.arange(
                len(self.ids)
            )
        elif rule.window is None:
            self.first, self.last = np.full(split, split), np.full(split, len(self.ids))
        else:
            times = self.rows["at"].to_numpy()
            self.first = split + np.searchsorted(
                times[split:], times[:split] - rule.window // MICROSECOND
            )
            self.last = split + np.searchsorted(
                times[split:], times[:split], side="right"
            )
            if rule.earlier_only:
                sort_keys = (
                    np.unique(times, return_inverse=True)[1] * len(times)
                    + self.id_ranks
                )
                self.last = split + np.searchsorted(
                    sort_keys[split:], sort_keys[:split]
                )

    @classmethod
    def of(cls, rows: pa.Table, rule: MatchRule) -> "Tile | None":
        """Build a tile from rows with a ``side`` column, or return None if either side is empty."""
        if rows["side"][0].as_py() == BOTH:
            return cls(block := Block(rows, rule), block, rule)
        is_left = pc.equal(rows["side"], LEFT)
        if len(is_left.unique()) == 1:
            return None
        return cls.against(
            rows.filter(is_left), Block(rows.filter(pc.invert(is_left)), rule), rule
        )

    @classmethod
    def against(cls, left: pa.Table, right: Block, rule: MatchRule) -> "Tile":
        return cls(Block(left, rule, right), right, rule)

    def strips(self) -> Iterator[tuple[slice, slice]]:
        """Yield strips of left rows with the range of right rows to compare them with, to bound memory usage."""
        for start in range(0, len(self.first), STRIP_ROWS):
            stop = min(start + STRIP_ROWS, len(self.first))
            if self.first[start] < self.last[stop - 1]:
                yield slice(start, stop), slice(self.first[start], self.last[stop - 1])

    def in_right_block(self, columns: slice) -> slice:
        """Convert a range of tile indices to the right-block indices that the measures use."""
        return slice(columns.start - self.split, columns.stop - self.split)

    def matches(self) -> Iterator[Matches]:
        """Yield all matches in order, in small batches. All matches of a left row are in the same batch."""
        min_sim = self.rule.min_sim or 0
        min_trgm = self.rule.min_trgm or 0
        measures = [
            (self.cosines, min_sim - 2 * self.errors.max()),
            (self.jaccards, min_trgm),
        ]
        thresholds = {
            measure: float(threshold) for measure, threshold in measures if measure
        }
        prefilter = (
            self._screened if self.cell_mates is None else self._screened_by_cell
        )
        for rows, columns, candidates in prefilter(thresholds):
            positions = np.flatnonzero(candidates)
            i = positions // candidates.shape[1]
            i, j = self._admitted(
                i + rows.start, positions - i * candidates.shape[1] + columns.start
            )
            if len(i):
                sim, trgm = (
                    m.of_pairs(i, j - self.split) if m else np.full(len(i), np.nan)
                    for m, _ in measures
                )
                matched = (sim + self.errors[i] + self.errors[j] >= min_sim) | (
                    trgm >= min_trgm
                )
                if matched.any():
                    yield Matches(i, j, sim, trgm).take(matched)

    def variant_matches(self) -> Iterator[tuple[int, Matches]]:
        """Yield the index and `matches` of each variant of the rule. A rule without variants uses index 0."""
        for matches in self.matches():
            if not self.rule.variants:
                yield 0, matches
            for variant, (min_sim, min_trgm) in enumerate(self.rule.variants):
                if (
                    matched := (matches.sim >= min_sim) | (matches.trgm >= min_trgm)
                ).any():
                    yield variant, matches.take(matched)

    def describe(self, matches: Matches) -> dict[str, pa.Array]:
        return {
            "id": self.ids.take(matches.left),
            "match_id": self.ids.take(matches.right),
            "sim": pa.array(matches.sim, from_pandas=True),
            "trgm": pa.array(matches.trgm, from_pandas=True),
        }

    def _screened(
        self, thresholds: dict[SimilarityMeasure, float]
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each strip with a mask of the pairs that pass any prefilter."""
        pair_filters = [
            measure.sieve(threshold) for measure, threshold in thresholds.items()
        ]
        for rows, columns in self.strips():
            candidates = np.zeros(
                (rows.stop - rows.start, columns.stop - columns.start), bool
            )
            for mark_candidates in pair_filters:
                mark_candidates(candidates, rows, self.in_right_block(columns))
            yield rows, columns, candidates

    def _screened_by_cell(
        self, thresholds: dict[SimilarityMeasure, float]
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Like `_screened`, but only test pairs that share a cell. A bitmap deduplicates pairs that share several."""
        prefilters = [
            measure.screen(threshold) for measure, threshold in thresholds.items()
        ]
        num_right_rows = len(self.ids) - self.split
        bitmap = np.zeros((len(self.first), (num_right_rows + 7) // 8), np.uint8)
        for (left, right, bound), (left_indices, right_indices) in product(
            prefilters, self.cell_mates
        ):
            right_matrix = right.take(right_indices, axis=0).T
            for start in range(0, len(left_indices), STRIP_ROWS):
                rows = left_indices[start : start + STRIP_ROWS]
                candidates = left.take(rows, axis=0) @ right_matrix >= bound
                if np.count_nonzero(candidates):
                    has_candidates = candidates.any(axis=1)
                    full_mask = np.zeros(
                        (np.count_nonzero(has_candidates), num_right_rows), bool
                    )
                    full_mask[:, right_indices] = candidates[has_candidates]
                    bitmap[rows[has_candidates]] |= np.packbits(full_mask, axis=1)
        for rows, columns in self.strips():
            yield rows, columns, np.unpackbits(bitmap[rows], axis=1).view(bool)[
                :, self.in_right_block(columns)
            ]

    def _admitted(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = (self.first[i] <= j) & (j < self.last[i])
        if self.rule.skip_self:
            keep &= self.id_ranks[i] != self.id_ranks[j]
        return i[keep], j[keep]
