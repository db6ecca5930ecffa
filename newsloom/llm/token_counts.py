"""Exact token counts of every prefix of a text, for SentencePiece BPE models.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text. So exactly one of the pieces ending at a position can follow the last piece of the preceding prefix,
and the count at that position is that prefix's count plus one. A single pass of this recurrence builds a
lookup table, so truncation and token budget queries can run in SQL without re-tokenizing.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    nullifzero,
    reverse,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from newsloom.llm.corpus import coalesce_to_empty
from newsloom.llm.texts import SegmentEncoder, chunk_spans, wrap_texts
from newsloom.llm.tokenization import read_tokenizer_file

SPACE_MARK = "▁"
PAIR_CACHE_SIZE = 1 << 18


class PrefixCounter:
    """Computes prefix token counts for one model, which must use byte fallback and must not normalize its input."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in range(processor.get_piece_size())
            if not (
                processor.is_control(piece_id)
                or processor.is_byte(piece_id)
                or processor.is_unknown(piece_id)
            )
        }
        self._endings = ahocorasick.Automaton()
        for piece_id, piece in self._pieces.items():
            self._endings.add_word(piece, (piece_id, len(piece)))
        self._endings.make_automaton()
        self._follows = lru_cache(PAIR_CACHE_SIZE)(self._is_encoding)

        # The recurrence restarts between any two adjacent bytes that no piece contains, so it is safe to split there.
        boundary_table = np.ones((256, 256), bool)
        boundary_table[:, 0x80:0xC0] = False
        boundary_table[
            tuple(
                zip(
                    *{
                        pair
                        for piece in self._pieces.values()
                        for pair in pairwise(piece.encode())
                    }
                )
            )
        ] = False
        self._coder = SegmentEncoder(boundary_table, self._steps, np.int32)

        sample_text = " Unnormalized  ﬁelds,\n\tＡ 12 \U0001f9ed "
        expected = [
            len(processor.encode(sample_text[:length]))
            for length in range(len(sample_text) + 1)
        ]
        if self(pa.array([sample_text]))[0].as_py() != expected:
            raise ValueError(
                "prefix counts need a BPE model with byte fallback and without normalization"
            )

    def _is_encoding(self, prev_id: int | None, piece_id: int) -> bool:
        """Check that a piece and its predecessor, if any, round-trip when their text is encoded after a newline."""
        pair = [piece_id] if prev_id is None else [prev_id, piece_id]
        return (
            self._processor.encode("\n" + "".join(map(self._pieces.get, pair)))[2:]
            == pair
        )

    def _steps(self, segment: str) -> bytes:
        """Return the change in token count at each character of a segment, as packed integers."""
        last_ids: list[int | None] = [None] * (len(segment) + 1)
        starts = list(range(-1, len(segment)))
        for end, (piece_id, length) in self._endings.iter(segment):
            if last_ids[end + 1] is None and self._follows(
                last_ids[end + 1 - length], piece_id
            ):
                last_ids[end + 1], starts[end + 1] = piece_id, end + 1 - length
        counts = [0]
        for end, character in enumerate(segment, 1):
            counts.append(
                counts[starts[end]]
                + (len(character.encode()) if last_ids[end] is None else 1)
            )
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # The model prepends a space to every non-empty text. That space's entry is reused for the empty prefix.
        deltas, offsets = self._coder(
            pc.replace_substring(wrap_texts(texts, " ", ""), SPACE_MARK, " ")
        )
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_counts``, an array whose element ``n`` (0-based) is the token count of the first ``n`` code points.

    Counts match SentencePiece's for the prefix alone, without BOS or EOS tokens. They can decrease as a word
    is completed. A null or empty text gives ``[0]``. Rows are processed independently, with no shuffle.
    """
    model = read_tokenizer_file(tokenizer_path)

    @arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or PrefixCounter(model)
            yield from (counter(texts[span]) for span in chunk_spans(texts))

    return docs.withColumn("prefix_counts", prefix_counts(coalesce_to_empty()))


def total_tokens() -> Column:
    return element_at("prefix_counts", -1).cast("long")


def tokens_of_prefix(length: Column | int) -> Column:
    """Return the token count of the first ``length`` code points, clamping ``length`` to the bounds of the text."""
    return get(
        "prefix_counts", greatest(lit(0), least(lit(length), size("prefix_counts") - 1))
    )


def longest_prefix(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens; null for a negative budget."""
    within_budget = transform(reverse("prefix_counts"), lambda count: count <= budget)
    # Only search the array when the text exceeds the budget.
    position_from_end = when(total_tokens() <= budget, 1).otherwise(
        nullifzero(array_position(within_budget, True))
    )
    return size("prefix_counts") - position_from_end


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    return left(coalesce_to_empty(), longest_prefix(budget))
