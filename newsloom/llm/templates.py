"""Encode texts as templates, with typed placeholders for numbers, units and names, and align pairs of templates.

Two texts match only if their placeholder values map one-to-one: both must repeat values in the same positions. Each
placeholder is therefore encoded as the distance to the previous occurrence of its value (Baker, 1993).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash

from newsloom.llm.texts import (
    SegmentEncoder,
    boundaries_after_letters,
    boundaries_before_spaces,
    lengths_to_offsets,
)

# English words for numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
)
# Units of length, mass, volume, time, money and proportion, in the singular.
UNITS = frozenset(
    """mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile mph
    mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre gallon cup pint quart
    second sec minute min hour hr day week month year
    cent dollar euro yen rupee peso usd eur gbp
    % percent ° degree""".split()
)
# English words that are capitalised only because they start a sentence, and so are not treated as names.
SENTENCE_STARTERS = frozenset(
    """a after all an and are as at before but by calculate can do does each every find for from given he her his
    how i if in is it its let of on she so suppose that the their then there these they this to we what when where
    which while who why with you""".split()
)
TOKEN = regex.compile(
    r"\d+(?:[.,]\d+)*|\p{Han}|[[\p{L}\p{M}]--\p{Han}]+|[\p{Sc}%°]", regex.V1
)

# Each text is encoded in four views: verbatim, with numbers and units masked, with capitalised words also masked,
# and with adjacent capitalised words merged into one placeholder. The first two match copies that differ in case. The
# third matches a name after another capitalised word ('Yesterday Tom'), and the last a multi-word name ('Mary Ann').
VIEWS = ("verbatim", "quantities", "names", "full names")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NAME, FURTHER_NAME = (
    np.frombuffer(xxhash.xxh3_64_digest(placeholder), np.uint64)[0]
    for placeholder in (b"<name>", b"<name>+")
)
NAME_SEPARATORS = (" ", "-")
BREAK_TOKEN = bytes(24)
LITERAL = -1


class Template(NamedTuple):
    """A sequence of token hashes with their back-references.

    Attributes:
        tokens: The hash of each token.
        back: The distance to the previous placeholder with the same value, 0 for a first occurrence, or
            `LITERAL` if the token is not a placeholder.
    """

    tokens: np.ndarray
    back: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, values: np.ndarray) -> "Template":
        placeholder_idx = np.flatnonzero(tokens != values)
        sorted_idx = placeholder_idx[np.argsort(values[placeholder_idx], kind="stable")]
        is_repeat = values[sorted_idx[1:]] == values[sorted_idx[:-1]]
        back_refs = np.full(len(tokens), LITERAL, np.int32)
        back_refs[placeholder_idx] = 0
        back_refs[sorted_idx[1:][is_repeat]] = np.diff(sorted_idx)[is_repeat]
        return cls(tokens, back_refs)

    @classmethod
    def unpacked(cls, data: bytes) -> "Template":
        num_tokens = len(data) // 12
        return cls(
            np.frombuffer(data, np.uint64, num_tokens),
            np.frombuffer(data, np.int32, offset=8 * num_tokens),
        )

    def packed(self) -> bytes:
        return self.tokens.tobytes() + self.back.tobytes()

    def stretch(self, start: int, stop: int) -> "Template":
        """Return a slice of the template, resetting back-references that point before ``start`` to 0."""
        back_refs = self.back[start:stop]
        return Template(
            self.tokens[start:stop],
            np.where(back_refs > np.arange(len(back_refs)), np.int32(0), back_refs),
        )

    def windows(
        self, lengths: Collection[int], view: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window length that fits, with the hashes of all sliding windows of that length.

        The hash buffer is reused, so each array is only valid until the next iteration.
        """
        hashes = np.full(len(self.tokens) + 1, view + 1, np.uint64)
        for length in range(1, min(max(lengths, default=0), len(self.tokens)) + 1):
            hashes = hashes[:-1]
            hashes += self.tokens[length - 1 :]
            hashes *= HASH_MULTIPLIER
            if length in lengths:
                yield length, hashes.view(np.int64)


def get_word_views(word: str) -> tuple[str, str, str]:
    """Return a word's token in each of the first three `VIEWS`."""
    value = word.casefold()
    if word[0].isdigit() or value in NUMBER_WORDS:
        return value, "<number>", "<number>"
    if (
        value in UNITS
        or value.removesuffix("s") in UNITS
        or unicodedata.category(word[0]) == "Sc"
    ):
        return value, "<unit>", "<unit>"
    return (
        value,
        value,
        "<name>" if word[0].isupper() and value not in SENTENCE_STARTERS else value,
    )


class TemplateEncoder:
    """Encodes batches of texts as templates, caching the encoding of each distinct word."""

    def __init__(self):
        self._coder = SegmentEncoder(
            boundaries_before_spaces() | boundaries_after_letters(),
            _encode_segment,
            np.uint64,
        )

    def views(self, texts: pa.Array) -> Iterator[tuple[Template, np.ndarray]]:
        """For each of the `VIEWS`, yield all texts concatenated into one template, and their offsets in it."""
        hashes, offsets = self._coder(texts)
        hashes, offsets = hashes.reshape(-1, 3), offsets // 3
        is_name = (hashes[:, 2] == NAME) | (hashes[:, 2] == FURTHER_NAME)
        follows_name = np.append(False, is_name)
        follows_name[offsets] = False
        continues_name = follows_name[:-1] & (hashes[:, 2] == FURTHER_NAME)

        is_word = hashes[:, 0] != 0
        word_idx = np.flatnonzero(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
        values, quantities, names = (hashes[word_idx, column] for column in range(3))
        names[is_name[word_idx]] = NAME
        for tokens in (values, quantities, names):
            yield Template.of(tokens, values), offsets
        group_starts = np.flatnonzero(~continues_name[word_idx])
        yield Template.of(
            names[group_starts], np.add.reduceat(values, group_starts)
        ), np.searchsorted(group_starts, offsets)


def find_common_spans(
    left: Template, right: Template, window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (left start, right start, length) for each maximal common span of at least ``window_size`` tokens.

    Only the first and last window of each span are paired, so two runs of equal windows cost O(m + n), not O(m * n).
    """
    left_hashes, right_hashes = (
        dict(template.windows([window_size])).get(window_size, np.empty(0)).tolist()
        for template in (left, right)
    )
    starts = sorted(
        (i - j, i) for i, j in _find_match_starts(left_hashes, right_hashes)
    )
    ends = sorted(
        (len(left_hashes) - len(right_hashes) - i + j, len(left_hashes) - 1 - i)
        for i, j in _find_match_starts(left_hashes[::-1], right_hashes[::-1])
    )
    for (shift, first), (_, last) in zip(starts, ends):
        yield first, first - shift, last - first + window_size


def _find_match_starts(
    left_hashes: list[int], right_hashes: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of matching windows whose preceding windows don't also match."""
    right_index = defaultdict(lambda: defaultdict(list))
    for j, (prev_hash, window_hash) in enumerate(
        zip([None, *right_hashes], right_hashes)
    ):
        right_index[window_hash][prev_hash].append(j)
    for i, (prev_hash, window_hash) in enumerate(
        zip(["start", *left_hashes], left_hashes)
    ):
        for right_prev_hash, positions in right_index.get(window_hash, {}).items():
            if right_prev_hash != prev_hash:
                yield from ((i, j) for j in positions)


def _encode_segment(segment: str) -> bytes:
    """Encode each word as three hashes. Trailing punctuation becomes a `BREAK_TOKEN`, which ends a multi-word name."""
    text = unicodedata.normalize("NFKC", segment)
    hashes = []
    end = 0
    for word in TOKEN.findall(text):
        start = text.index(word, end)
        value, quantity, name = get_word_views(word)
        if name == "<name>" and text[end:start] in NAME_SEPARATORS:
            name += "+"
        hashes += map(
            xxhash.xxh3_64_digest, (value.encode(), quantity.encode(), name.encode())
        )
        end = start + len(word)
    return b"".join(hashes) + BREAK_TOKEN * (end < len(text))
