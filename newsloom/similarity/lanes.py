"""Integer-quantized cosine prefilter that packs three pairs into each float64 multiplication.

Unit vectors are scaled and rounded to integers. Several right rows are packed into one, each shifted into its own bit
lane. A lane is wide enough for any partial sum of a dot product, so the matrix product is exact. The threshold is
lowered by the worst-case quantization error, so there are no false negatives.
"""

import math
from collections.abc import Callable

import numpy as np

from newsloom.functions.vectors import iter_cache_slices

# float64 represents integers of this many bits exactly, including the sign.
SIGNED_BITS = 54

# Dot products of vectors up to this norm fit in a third of those bits.
MAX_QUANTIZED_NORM = 361
MIN_SCALE = 256


class QuantizedRows:
    """Quantized prefilter vectors for ``rows``: the ``head`` dimensions are rounded, the tail norms rounded up.

    ``reduce_fn`` returns the unquantized prefilter vectors for a batch of rows. ``width`` is the number of dimensions
    of the original vectors.
    """

    def __init__(
        self,
        rows: np.ndarray,
        reduce_fn: Callable[[np.ndarray, int], np.ndarray],
        head: int,
        width: int,
    ):
        norm_margin = math.sqrt(width) / 2 + 1
        self.rows = rows
        self.scale = max(MAX_QUANTIZED_NORM - norm_margin, MIN_SCALE)
        self.lane_bits = math.ceil((self.scale + norm_margin + 1) ** 2).bit_length() + 1
        self.values = np.empty(
            (len(rows), reduce_fn(rows[:0], head).shape[1]), np.int16
        )
        self.lengths, self.errors = np.empty((2, len(rows)))
        for chunk in iter_cache_slices(len(rows)):
            scaled = reduce_fn(rows[chunk], head) * self.scale
            exact, rounded = scaled[:, :head], np.rint(scaled[:, :head])
            self.values[chunk, :head], self.values[chunk, head:] = rounded, np.ceil(
                scaled[:, head:]
            )
            self.lengths[chunk], self.errors[chunk] = (
                np.sqrt(np.vecdot(x, x)) for x in (exact, exact - rounded)
            )


class PackedLanes:
    """The right side of a prefilter, with consecutive `QuantizedRows` packed into the lanes of one ``values`` row."""

    def __init__(self, right: QuantizedRows):
        self.rows = right.rows
        self.length = right.lengths.max(initial=0)
        self.error = right.errors.max(initial=0)
        self.count = SIGNED_BITS // right.lane_bits
        self.top = 1 << right.lane_bits - 1
        self.weights = 1 << right.lane_bits * np.arange(self.count, dtype=np.int64)
        self.values = np.zeros(
            (math.ceil(len(self.rows) / self.count), right.values.shape[1])
        )
        for chunk in iter_cache_slices(len(self.values)):
            for lane, weight in enumerate(self.weights):
                lane_values = right.values[lane :: self.count][chunk]
                self.values[chunk][: len(lane_values)] += lane_values * float(weight)

    def span(self, columns: slice) -> slice:
        """Return the slice of ``values`` that contains the given range of right rows."""
        start, stop = np.searchsorted(self.rows, [columns.start, columns.stop])
        return slice(start // self.count, math.ceil(stop / self.count))

    def bounds(self, left: QuantizedRows, threshold: float) -> np.ndarray:
        """Return, per left row, a lower bound on quantized products whose unquantized value reaches ``threshold``.

        For u and v quantized to u' and v', dot(u, v) - dot(u', v') = dot(u - u', v) + dot(u', v - v'), and
        Cauchy-Schwarz bounds both terms. An extra 1 is subtracted because a negative lane may borrow from the next.
        """
        max_error = (
            left.errors * self.length + (left.lengths + left.errors) * self.error
        )
        return (
            np.floor(threshold * left.scale**2 - max_error)
            .clip(0, self.top)
            .astype(np.int64)
            - 1
        )

    def reaching(
        self, products: np.ndarray, offset: int, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose products may reach ``bounds``, which must be positive.

        The columns of ``products`` correspond to the rows of ``values`` starting at ``offset``. Each lane is biased so
        that its top bit holds the comparison result. A pair is a row index of ``products`` and an entry of ``rows``.
        """
        flags = products.astype(np.int64)
        flags += ((self.top - bounds) * self.weights.sum())[:, None]
        flags &= self.top * self.weights.sum()
        i, j = np.divmod(np.flatnonzero(flags != 0), flags.shape[1])
        hits, lane = np.nonzero(flags[i, j][:, None] & self.top * self.weights)
        positions = (offset + j[hits]) * self.count + lane
        in_range = positions < len(self.rows)
        return i[hits[in_range]], self.rows[positions[in_range]]
