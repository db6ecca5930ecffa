"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from newsloom.llm.corpus import coalesce_to_empty
from newsloom.llm.texts import (
    SegmentEncoder,
    iter_chunks,
    boundaries_after_letters,
    boundaries_before_spaces,
    offsets_to_run_ids,
    split_runs,
)

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f" ?[{LATIN_LETTERS}]+")
# Word boundaries that a byte-pair lookup can't detect: after an accented letter, and after a single newline.
WORD_END = re.compile(
    rf"(?<=[{LATIN_LETTERS}])(?=[-\n .,;:!?#$%&*()/])|(?<=\A\n)(?=[{LATIN_LETTERS}])"
)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file from a local path, resolving relative paths against TOKENIZER_DIR if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def build_token_encoder(definition: bytes) -> SegmentEncoder:
    """Build an encoder from a ``tokenizers`` definition that caches ids per distinct word and adds no special tokens.

    This is equivalent to encoding whole texts if the tokenizer splits words from the whitespace and punctuation
    that follow them, as byte-level and word-level BPE do. Other tokenizers raise a ValueError.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    translation_table = _build_translation_table(tokenizer)

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_segment(segment: str) -> bytes:
        if translation_table and PLAIN_WORD.fullmatch(segment):
            return array(
                "I",
                [
                    token.id
                    for token in model.tokenize(segment.translate(translation_table))
                ],
            ).tobytes()
        if len(parts := WORD_END.split(segment)) > 1:
            return b"".join([encoder[part] for part in parts])
        return array("I", encode_text(segment)).tobytes()

    boundary_table = boundaries_before_spaces() | boundaries_after_letters()
    # Never split a run of whitespace, even if it starts with a multi-byte character.
    boundary_table[
        [
            chr(code_point).encode()[-1]
            for code_point in range(0x80, 0x3001)
            if chr(code_point).isspace()
        ]
    ] = False
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            boundary_table[pair] = False
    encoder = SegmentEncoder(boundary_table, encode_segment, np.uint32)
    sample_text = "It's 1,250 km.\n\n  Olá, wide   World!\tend "
    if encoder(pa.array([sample_text]))[0].tolist() != encode_text(sample_text):
        raise ValueError(
            "the tokenizer doesn't encode words independently of each other"
        )
    return encoder


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a per-character table that normalizes and pre-tokenizes Latin words, or return None if that isn't possible."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.strip().isalpha() for token in added_tokens
    ):
        return None
    letters = re.findall(f"[{LATIN_LETTERS}]", bytes(range(256)).decode("latin-1"))
    translation_table = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in letters
    }
    translation_table[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix("a")
    sample_text = "".join([" ", *letters, *letters])
    return (
        translation_table
        if pre_tokenize(sample_text) == [sample_text.translate(translation_table)]
        else None
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``max_length`` ids.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (unsigned 32-bit, little-endian). A null or empty text gives one piece containing
    only ``end_id``. Every row is tokenized, including duplicates.
    """
    texts_df = docs.select("doc_id", coalesce_to_empty())
    return texts_df.mapInArrow(
        partial(cut_pieces, read_tokenizer_file(tokenizer_path), max_length, end_id),
        piece_schema(docs),
    )


def piece_schema(docs: DataFrame) -> StructType:
    id_type = docs.select("doc_id").dtypes[0][1]
    return StructType.fromDDL(
        f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def cut_pieces(
    definition: bytes, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split the documents of one partition, as described in `tokenize_into_pieces`."""
    encoder = None
    for chunk in iter_chunks(batches):
        if encoder is None:
            encoder = build_token_encoder(definition)
        ids, offsets = encoder(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        piece_offsets, first_piece_idx = split_runs(offsets, max_length)
        doc_idx = offsets_to_run_ids(first_piece_idx)
        buffers = [
            None,
            pa.py_buffer((piece_offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": (np.arange(len(doc_idx)) - first_piece_idx[doc_idx]).astype(
                    np.int32
                ),
                "start": piece_offsets[:-1] - offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            }
        )
