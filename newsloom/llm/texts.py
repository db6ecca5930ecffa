"""Handling many texts at once inside a task, in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
MEMO_BYTES = 112 << 20
CACHE_ENTRY_BYTES = 130


def chunk_spans(texts: pa.Array) -> Iterator[slice]:
    """Consecutive spans of whole texts with about `CHUNK_BYTES` each, or more where a text is that long."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of their ``text`` column."""
    return (batch[span] for batch in batches for span in chunk_spans(batch["text"]))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    return pc.binary_join_element_wise(
        pa.scalar(before, texts.type), pa.scalar(after, texts.type), texts
    )


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_runs(offsets: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut runs into parts of ``most`` elements and a rest; an empty run has one empty part.

    Returns the offsets of the parts among the elements, and those of the runs among the parts.
    """
    runs = lengths_to_offsets(np.maximum(1, -(-np.diff(offsets) // most)))
    run = offsets_to_run_ids(runs)
    return (
        np.append(offsets[run] + (np.arange(len(run)) - runs[run]) * most, offsets[-1]),
        runs,
    )


def build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def boundaries_before_spaces() -> np.ndarray:
    """A table of byte pairs that cuts a text into words, each with the white space before it."""
    return np.outer(~build_byte_mask(whitespace), build_byte_mask(whitespace))


def boundaries_after_letters() -> np.ndarray:
    """A table of byte pairs that cuts between an ASCII letter and any other ASCII character."""
    letters = build_byte_mask(ascii_letters)
    return np.outer(letters, ~letters & (np.arange(256) < 128))


class SegmentEncoder(dict):
    """Turns texts into arrays by cutting them into segments and coding each distinct segment once.

    ``cuts[a, b]`` tells whether a segment ends between the bytes ``a`` and ``b``, and ``code`` gives the
    values of a segment as packed ``dtype``. Codes are remembered until they fill `MEMO_BYTES`.
    """

    def __init__(self, cuts: np.ndarray, code: Callable[[str], bytes], dtype: np.dtype):
        self._cuts = cuts.ravel()
        self._code = code
        self._dtype = np.dtype(dtype)
        self._size = 0

    def __missing__(self, segment: str) -> bytes:
        if self._size > MEMO_BYTES:
            self.clear()
            self._size = 0
        self[segment] = code = self._code(segment)
        self._size += CACHE_ENTRY_BYTES + len(segment) + len(code)
        return code

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts in a row, and the offsets of the texts among them."""
        data, offsets = flatten_to_bytes(texts)
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_bound[offsets] = True
        bounds = np.flatnonzero(is_bound)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        codes = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary())
        values, starts = flatten_to_bytes(codes.take(segments.indices))
        return (
            values.view(self._dtype),
            starts[np.searchsorted(bounds, offsets)] // self._dtype.itemsize,
        )
