"""Binary fuse filter (Graf and Lemire, 2022): a static membership filter for 64-bit keys, at just over a byte per key.

Each key maps to one cell in each of three consecutive segments, and is reported as present if the XOR of those
cells equals its 8-bit fingerprint. There are no false negatives, and the false positive rate is 1 in 256.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil, log

import numpy as np

ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter for the given keys, retrying with a new seed until peeling succeeds."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's empirical formulas for segment length and capacity make the first attempt likely to succeed.
        segment_length = 1 << min(int(log(size, 3.33) + 2.25), 16)
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6, size))
        cells = np.zeros(
            max(ARITY, ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in count():
            cell_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, len(cells)
            )
            rounds = _peel_keys(cell_indices, len(cells))
            if sum(len(key_indices) for key_indices, _ in rounds) == len(keys):
                for key_indices, assigned_cells in reversed(rounds):
                    cells[assigned_cells] = fingerprints[
                        key_indices
                    ] ^ np.bitwise_xor.reduce(cells[cell_indices[:, key_indices]])
                return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.cells)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[cell_indices])
            == fingerprints
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's three cell indices and its fingerprint."""
    segment_hash = _splitmix64(_splitmix64(keys.astype(np.uint64)) + seed)
    offset_hash = _splitmix64(segment_hash)
    first_segment = segment_hash % (num_cells // segment_length - ARITY + 1)
    cell_indices = [
        (first_segment + i) * segment_length + (offset_hash >> 16 * i) % segment_length
        for i in range(ARITY)
    ]
    return np.array(cell_indices, np.int64), (offset_hash >> 56).astype(np.uint8)


def _peel_keys(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that are the only key in a cell, returning (key indices, cell indices) for each round."""
    key_counts = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(
        key_index_sums,
        cell_indices.ravel(),
        np.tile(np.arange(cell_indices.shape[1]), ARITY),
    )
    rounds = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        rounds.append((key_indices, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, key_indices].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(key_indices, ARITY))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return rounds
