"""Cosine and Jaccard similarity between the rows of two blocks, computed as matrix products.

Each measure provides a prefilter, ``screen``: matrices L and R and a bound such that L[i] @ R[j] reaches the bound
for every pair that reaches the threshold. Prefiltering is cheap and has no false negatives; the candidate pairs are
then scored exactly, in double precision. Duplicate rows are scored only once.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from copy import copy
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.functions.vectors import rowwise_dot, iter_cache_slices
from newsloom.similarity.lanes import PackedLanes, QuantizedRows

Screen = tuple[np.ndarray, np.ndarray, float]
RowSelector = np.ndarray | slice
PairFilter = Callable[[np.ndarray, slice, slice], None]

# Unrelated articles rarely exceed this cosine. It only tunes how many dimensions the prefilter needs.
NOISE_CEILING = 0.42

# The quantized prefilter picks its dimensions for a threshold this much lower, so rounding adds no extra candidates.
ROUNDING_ALLOWANCE = 0.02

# Covers single-precision rounding errors.
PREFILTER_TOLERANCE = 1e-3

# The prefilter stores one norm per segment of this many tail dimensions. A single norm for the whole tail would let
# unrelated vectors pass if their weight is concentrated in a few dimensions, as with word counts.
SEGMENT_DIMENSIONS = 32

# Prefilter bits per character of a typical padded headline; with fewer, unrelated headlines start to pass.
BITS_PER_CHARACTER = 1.85

# A matrix product scores about this many pairs in the time it takes to gather the rows of one pair.
GATHER_COST = 15

# Prefilter products are computed for this many right rows at a time, so that they stay in the CPU cache.
PREFILTER_COLUMNS = 1024

# Enumerating one pair that shares a trigram costs about as much as multiplying that trigram's bits for this many pairs.
PAIR_ENUMERATION_COST = 600
MAX_ENUMERATED_PAIRS = 1 << 18
MATMUL_BITS = 1024

# float32 represents integers of this many bits exactly.
EXACT_BITS = 24


class SimilarityMeasure(ABC):
    """Similarity between a set of rows and the rows of a ``partner``, which are referred to as columns.

    Without a partner, the rows are compared with each other.
    ``originals`` maps each row to its own index or that of an earlier duplicate.
    """

    originals: np.ndarray
    _partner: Self | None

    @property
    def partner(self) -> Self:
        return self._partner or self

    def facing(self, other: Self) -> Self:
        """Return a shallow copy with ``other`` as its partner.

        ``other`` must be this measure, its partner, or a measure that has this one as its partner.
        """
        measure = copy(self)
        measure._partner = other
        return measure

    @abstractmethod
    def screen(self, threshold: float) -> Screen: ...

    @abstractmethod
    def of_all(self, rows: RowSelector, columns: RowSelector) -> np.ndarray: ...

    @abstractmethod
    def of_few(self, i: np.ndarray, j: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def sieve(self, threshold: float) -> PairFilter:
        """Return the prefilter as a function that marks candidate pairs in a mask over the given rows and columns."""

    def of_pairs(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return the similarity of each row in ``i`` to the corresponding column in ``j``."""
        (rows, row_inverse), (columns, column_inverse) = _unique_with_inverse(
            self.originals[i]
        ), _unique_with_inverse(self.partner.originals[j])
        if len(i) * GATHER_COST > len(rows) * len(columns):
            return self.of_all(rows, columns)[row_inverse, column_inverse]
        return np.concatenate(
            [self.of_few(i[chunk], j[chunk]) for chunk in iter_cache_slices(len(i))]
        )


class CosineSimilarity(SimilarityMeasure):
    """Cosine similarity between matrix rows; NaN if either row is all zeros."""

    def __init__(self, values: np.ndarray, partner: Self | None = None):
        self.values = values
        self._partner = partner
        self._forms = {}
        self.squares = rowwise_dot(values, values)
        self.squares[self.squares == 0] = np.nan
        self.originals = np.arange(len(values))
        first_index_by_prefix = {}
        for index, row in enumerate(values):
            first_index = first_index_by_prefix.setdefault(row[:64].tobytes(), index)
            if first_index != index and np.array_equal(row, values[first_index]):
                self.originals[index] = first_index

    def screen(self, threshold: float) -> Screen:
        """Return unit vectors with each tail segment replaced by its norm, which can only increase a dot product."""
        head_dims = self._head(threshold)
        left, right = (
            side._form(CosineSimilarity._all_reduced, head_dims)
            for side in (self, self.partner)
        )
        return left, right, threshold - PREFILTER_TOLERANCE

    def sieve(self, threshold: float) -> PairFilter:
        """Return the quantized prefilter from `newsloom.similarity.lanes`, built only from rows that have a vector."""
        head_dims = self._head(threshold - ROUNDING_ALLOWANCE)
        left = self._form(CosineSimilarity._rounded, head_dims)
        right = self.partner._form(CosineSimilarity._lanes, head_dims)
        bounds = right.bounds(left, threshold - PREFILTER_TOLERANCE)
        if (bounds <= 0).any():
            return lambda candidates, rows, columns: candidates.fill(True)

        def mark_candidates(
            candidates: np.ndarray, rows: slice, columns: slice
        ) -> None:
            left_span = slice(*np.searchsorted(left.rows, [rows.start, rows.stop]))
            right_span = right.span(columns)
            if left_span.start == left_span.stop:
                return
            for chunk, products in _iter_chunked_products(
                left.values[left_span].astype(np.float64), right.values[right_span]
            ):
                i, j = right.reaching(
                    products, right_span.start + chunk.start, bounds[left_span]
                )
                in_range = (columns.start <= j) & (j < columns.stop)
                candidates[
                    left.rows[left_span][i[in_range]] - rows.start,
                    j[in_range] - columns.start,
                ] = True

        return mark_candidates

    def of_all(self, rows: RowSelector, columns: RowSelector) -> np.ndarray:
        dots = (
            self.values[rows].astype(np.float64)
            @ self.partner.values[columns].astype(np.float64).T
        )
        return np.clip(
            dots / np.sqrt(np.outer(self.squares[rows], self.partner.squares[columns])),
            -1,
            1,
        )

    def of_few(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        dots = rowwise_dot(self.values[i], self.partner.values[j])
        return np.clip(dots / np.sqrt(self.squares[i] * self.partner.squares[j]), -1, 1)

    def _head(self, threshold: float) -> int:
        num_dims = self.values.shape[1]
        return min(
            num_dims,
            max(0, math.ceil(num_dims * (1 - threshold) / (1 - NOISE_CEILING))),
        )

    def _form(self, build_fn: Callable[[Self, int], Any], head_dims: int) -> Any:
        """Return the result of ``build_fn`` for ``head_dims``, cached for reuse by the next tile."""
        if build_fn not in self._forms or self._forms[build_fn][0] != head_dims:
            self._forms[build_fn] = head_dims, build_fn(self, head_dims)
        return self._forms[build_fn][1]

    def _reduced(self, rows: RowSelector, head_dims: int) -> np.ndarray:
        normalized = (
            self.values[rows] * np.nan_to_num(1 / np.sqrt(self.squares[rows, None]))
        ).astype(np.float32)
        segment_starts = np.arange(
            0, normalized.shape[1] - head_dims, SEGMENT_DIMENSIONS
        )
        return np.hstack(
            [
                normalized[:, :head_dims],
                np.sqrt(
                    np.add.reduceat(
                        normalized[:, head_dims:] ** 2, segment_starts, axis=1
                    )
                ),
            ]
        )

    def _all_reduced(self, head_dims: int) -> np.ndarray:
        reduced = np.empty(
            (len(self.values), self._reduced(slice(0), head_dims).shape[1]), np.float32
        )
        for chunk in iter_cache_slices(len(reduced)):
            reduced[chunk] = self._reduced(chunk, head_dims)
        return reduced

    def _rounded(self, head_dims: int) -> QuantizedRows:
        return QuantizedRows(
            np.flatnonzero(self.squares > 0),
            self._reduced,
            head_dims,
            self.values.shape[1],
        )

    def _lanes(self, head_dims: int) -> PackedLanes:
        return PackedLanes(self._rounded(head_dims))


class JaccardSimilarity(SimilarityMeasure):
    """Jaccard index between the trigram sets of padded headlines, stored as bitsets.

    The bits index the partner's trigram vocabulary. An out-of-vocabulary trigram can't be shared, so it only counts
    towards the size of its set.
    """

    def __init__(self, titles: list[str], partner: Self | None = None):
        self._partner, first_index_by_title = partner, {}
        self.originals = np.array(
            [
                first_index_by_title.setdefault(title, i)
                for i, title in enumerate(titles)
            ]
        )

        code_points = np.frombuffer(
            "".join(titles).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        windows = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        is_trigram = (code_points[1:-1] != ord(" ")) | (code_points[2:] != ord(" "))
        row_ids = np.repeat(np.arange(len(titles)), [len(title) for title in titles])[
            2:
        ][is_trigram]
        trigrams = pa.array(windows[is_trigram]).dictionary_encode()
        trigram_ids = trigrams.indices.to_numpy()
        self.trigrams = trigrams.dictionary

        if partner:
            vocab_ids = (
                pc.index_in(self.trigrams, partner.trigrams)
                .fill_null(-1)
                .to_numpy()[trigram_ids]
            )
            oov_row_ids = (
                np.unique(row_ids[vocab_ids < 0] << 32 | trigram_ids[vocab_ids < 0])
                >> 32
            )
            row_ids = row_ids[vocab_ids >= 0]
            trigram_ids = vocab_ids[vocab_ids >= 0]
            self.folded_words = partner.folded_words
        else:
            oov_row_ids = row_ids[:0]
            median_length = np.median([len(title) for title in first_index_by_title])
            self.folded_words = math.ceil(BITS_PER_CHARACTER * median_length / 64)
        num_words = self.folded_words * (
            len(self.partner.trigrams) // (64 * self.folded_words) + 1
        )
        self.bits = np.zeros((len(titles), num_words), np.uint64)
        masks = np.uint64(1) << (trigram_ids & 63).astype(np.uint64)
        np.bitwise_or.at(
            self.bits.reshape(-1), row_ids * num_words + (trigram_ids >> 6), masks
        )
        self.sizes = _popcount(self.bits) + np.bincount(
            oov_row_ids, minlength=len(titles)
        )

    def screen(self, threshold: float) -> Screen:
        """Return the bitsets XOR-folded into a few hundred bits, which can only reduce their Hamming distance.

        Two sets reach Jaccard t only if they differ in at most (1 - t) / (1 + t) of their summed sizes
        (the bitmap filter of Sandes, Teodoro and Melo, 2017). Two extra columns include each set's share of
        that limit in the dot product, which is an integer.
        """
        (left, left_share), (right, right_share) = self._folded(
            threshold
        ), self.partner._folded(threshold)
        # An integer that reaches the sum of two shares still reaches it with one rounded up and the other down.
        left_share = np.ceil(left_share).astype(np.float32)
        right_share = np.floor(right_share).astype(np.float32)
        return (
            np.hstack([left, -left_share, np.ones_like(left_share)]),
            np.hstack([right, np.ones_like(right_share), -right_share]),
            0,
        )

    def sieve(self, threshold: float) -> PairFilter:
        left, right, bound = self.screen(threshold)
        return lambda candidates, rows, columns: self._mark(
            candidates, left[rows], right[columns], bound
        )

    @staticmethod
    def _mark(
        candidates: np.ndarray, left: np.ndarray, right: np.ndarray, bound: float
    ) -> None:
        """Mark the pairs whose dot product reaches ``bound`` in ``candidates``.

        The products are small enough to pack several left rows into one multiplication, each in its own bit lane.
        A lane is wide enough for any partial sum, so the result is exact. It is biased so that its top bit indicates
        whether the product reaches the bound. Headlines of typical length allow three lanes.
        """
        max_sum = left.clip(0).sum(axis=1).max() + right[:, -1].max(initial=0)
        min_sum = left[:, -2].min(initial=0) + right[:, -1].min(initial=0)
        lane_bits = int(max(max_sum, -min_sum) + abs(bound)).bit_length() + 1
        weights = 1 << lane_bits * np.arange(max(1, EXACT_BITS // lane_bits))
        top_bit = 1 << lane_bits - 1
        lanes = np.resize(
            np.arange(len(left)), (len(weights), math.ceil(len(left) / len(weights)))
        )
        biased = left[lanes]
        biased[..., -2] += top_bit - bound
        for chunk, products in _iter_chunked_products(
            np.tensordot(weights.astype(np.float32), biased, 1), right
        ):
            flags = products.astype(np.int32).reshape(-1)
            flags &= int(weights.sum()) * top_bit
            hits = np.flatnonzero(flags != 0)
            i, j = np.divmod(hits, products.shape[1])
            for lane, is_candidate in zip(
                lanes, flags[hits] & weights[:, None] * top_bit != 0
            ):
                candidates[:, chunk][lane[i[is_candidate]], j[is_candidate]] = True

    def of_all(self, rows: RowSelector, columns: RowSelector) -> np.ndarray:
        intersection = _count_shared_bits(self.bits[rows], self.partner.bits[columns])
        return intersection / np.maximum(
            self.sizes[rows, None] + self.partner.sizes[columns] - intersection, 1
        )

    def of_few(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        intersection = _popcount(self.bits[i] & self.partner.bits[j])
        return intersection / np.maximum(
            self.sizes[i] + self.partner.sizes[j] - intersection, 1
        )

    def _folded(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        folded = np.bitwise_xor.reduce(
            self.bits.reshape(len(self.bits), -1, self.folded_words), axis=1
        )
        share = (_popcount(folded) - self.sizes * (1 - threshold) / (1 + threshold)) / 2
        return _unpack_bits(folded), np.where(self.sizes > 0, share - 1e-6, 1)[:, None]


def _iter_chunked_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the dot products of all left rows with each chunk of right rows. Each result overwrites the previous."""
    buffer = np.empty(len(left) * min(len(right), PREFILTER_COLUMNS), left.dtype)
    for start in range(0, len(right), PREFILTER_COLUMNS):
        chunk = slice(start, start + PREFILTER_COLUMNS)
        yield chunk, np.matmul(
            left,
            right[chunk].T,
            out=buffer[: len(left) * len(right[chunk])].reshape(len(left), -1),
        )


def _unique_with_inverse(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the position of each input index among them."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]


def _count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that each left bitset shares with each right bitset.

    Frequent bits are counted with a matrix product, rare bits by enumerating pairs from an inverted index.
    """
    (i, left_bits), (j, right_bits) = _find_set_bits(left), _find_set_bits(right)
    left_freq, right_freq = (
        np.bincount(bits, minlength=64 * left.shape[1])
        for bits in (left_bits, right_bits)
    )
    is_frequent = left_freq * right_freq * PAIR_ENUMERATION_COST > len(left) * len(
        right
    )
    shared = np.zeros((len(left), len(right)), np.int32)
    frequent_bits = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent_bits), MATMUL_BITS):
        bits = frequent_bits[start : start + MATMUL_BITS]
        shared += np.matmul(
            _extract_bit_columns(left, bits), _extract_bit_columns(right, bits).T
        ).astype(np.int32)

    postings = j[np.argsort(right_bits)]
    ends = np.cumsum(right_freq)[left_bits]
    counts = np.where(is_frequent, 0, right_freq)[left_bits]
    splits = np.searchsorted(
        np.cumsum(counts),
        np.arange(MAX_ENUMERATED_PAIRS, counts.sum(), MAX_ENUMERATED_PAIRS),
    )
    for rows, end, count in zip(
        *(np.split(values, splits) for values in (i, ends, counts))
    ):
        columns = postings[
            np.repeat(end - np.cumsum(count), count) + np.arange(count.sum())
        ]
        np.add.at(
            shared.reshape(-1),
            np.repeat(rows * len(right), count) + columns,
            np.int32(1),
        )
    return shared


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of every set bit."""
    flat_bytes = bitsets.view(np.uint8).reshape(-1)
    byte_indices = np.flatnonzero(flat_bytes != 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(flat_bytes[byte_indices], bitorder="little").view(bool)
    )
    return np.divmod(
        byte_indices[bit_indices >> 3] << 3 | bit_indices & 7, 64 * bitsets.shape[1]
    )


def _extract_bit_columns(bitsets: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (
        bitsets.view(np.uint8).take(bits >> 3, axis=1) >> (bits & 7).astype(np.uint8)
        & 1
    ).astype(np.float32)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _unpack_bits(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(bits).view(np.uint8), axis=1).astype(
        np.float32
    )
