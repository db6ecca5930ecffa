"""Tests for tokenization against the reference tokenizer, and for sequence packing invariants and efficiency."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from newsloom.llm import jobs, packing, tokenization
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import read_rows, rows_of, get_sample_dir

FRAGMENTS = [
    *"aZé ßÿ\t\n\x1c\xa0　.,'!1İΣ́📉漢",
    "'s",
    "'re",
    "word",
    "<|endoftext|>",
    "<|",
    "  ",
]


def load_reference_tokenizer(name=jobs.PACKING_TOKENIZER):
    return Tokenizer.from_buffer(tokenization.read_tokenizer_file(name))


def get_sequence_lengths(rows, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def make_pieces_df(spark, lengths, num_partitions):
    rows = [(length, "own", "own") for length in lengths]
    return spark.createDataFrame(
        rows, "length long, fill string, move string"
    ).repartition(num_partitions)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = tokenization.build_token_encoder(tokenization.read_tokenizer_file(name))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_uses_best_fit_rather_than_first_fit():
    bin_ids, offsets, bin_totals = packing.best_fit_decreasing(
        np.array([12, 9, 9, 2]), 20
    )
    assert (bin_ids.tolist(), offsets.tolist(), bin_totals.tolist()) == (
        [0, 1, 1, 1],
        [0, 0, 9, 18],
        [12, 20, 20, 20],
    )


def test_tokenizes_and_packs_sample_documents(spark):
    tokenizer = load_reference_tokenizer()
    expected = Counter()
    for doc in read_rows(get_sample_dir(), "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_no, piece_ids in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected[
                doc["doc_id"],
                piece_no,
                piece_no * 4096,
                len(piece_ids),
                zlib.crc32(piece_ids),
            ] += 1
    rows = rows_of(jobs.packing_plan(spark, get_sample_dir()))
    assert Counter(tuple(row.values())[:5] for row in rows) == expected
    assert np.mean(get_sequence_lengths(rows, 4096)) > 0.985 * 4096


def test_merges_partial_sequences_across_partitions_in_multiple_levels(spark):
    lengths = random.Random(0).choices(range(1, 6), k=210)
    rows = rows_of(packing.pack_pieces(make_pieces_df(spark, lengths, 70), 1000))
    assert get_sequence_lengths(rows, 1000) == [sum(lengths)] and {
        (row["fill"], row["move"]) for row in rows
    } == {("own", "own")}


def test_rebalancing_packs_short_and_long_pieces_from_different_partitions(spark):
    skewed_df = spark.range(0, 8000, numPartitions=4).selectExpr(
        "id", "if(id < 2000, 70L, 10L) AS length"
    )
    assert (
        len(get_sequence_lengths(rows_of(packing.pack_pieces(skewed_df, 100)), 100))
        == 2600
    )
    assert (
        len(
            get_sequence_lengths(
                rows_of(
                    packing.pack_pieces(
                        packing.rebalance_pieces(skewed_df), 100, items_per_task=1000
                    )
                ),
                100,
            )
        )
        < 2080
    )


def test_packs_all_pieces_when_no_sequence_can_be_filled(spark):
    assert (
        get_sequence_lengths(
            rows_of(
                packing.pack_pieces(
                    make_pieces_df(spark, [60] * 400, 3), 100, items_per_task=16
                )
            ),
            100,
        )
        == [60] * 400
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(PythonException, match="every length"):
        packing.pack_pieces(make_pieces_df(spark, [5, length], 1), 100)


def test_edge_case_rows_round_trip_through_sequences(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, prose(0, 30_000)),
        (None, "b"),
        (6, "c"),
        (6, "c"),
    ]
    docs_df = with_colliding_columns(documents(spark, texts))
    tokenizer = load_reference_tokenizer()
    packed_df = packing.pack_pieces(
        tokenization.tokenize_into_pieces(docs_df, jobs.PACKING_TOKENIZER, 64, 1), 64
    )
    actual, expected = Counter(), Counter()
    for row in rows_of(packing.assemble_sequences(packed_df)):
        actual.update(
            zip(
                row["doc_ids"],
                map(
                    tuple,
                    np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:]),
                ),
            )
        )
    for doc_id, text in texts:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    assert actual == expected
