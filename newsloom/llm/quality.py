"""Score document quality with an attention model over passages, trained on document-level labels."""

from collections.abc import Iterator
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, octet_length
from xxhash import xxh32_intdigest

from newsloom.folders import materialize
from newsloom.llm.attention import Bags, GatedAttention
from newsloom.llm.corpus import (
    bounded_sample,
    coalesce_to_empty,
    materialize_with_broadcast_hint,
)
from newsloom.llm.texts import (
    SegmentEncoder,
    iter_chunks,
    boundaries_before_spaces,
    lengths_to_offsets,
    offsets_to_run_ids,
    split_runs,
)

PASSAGE_WORDS = 64
VOCABULARY = 1 << 13
SHAPES = 128
LENGTHS = 16
DISTANCES = 8
NUM_FEATURES = SHAPES + LENGTHS + DISTANCES + 1
WORD_DTYPE = np.dtype([("hash", "<u4"), ("shape", "<u2"), ("length", "<u2")])
LETTERS_AND_DIGITS = regex.compile(r"[\p{L}\p{M}\p{N}]+")

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 32 << 20


def _encode_word_features(segment: str) -> bytes:
    """Encode a word's hash, shape (case, punctuation and whether it starts a line) and length."""
    word = segment.strip()
    alnum = "".join(LETTERS_AND_DIGITS.findall(word))
    case = (
        "a"
        if alnum.islower()
        else (
            "Aa"
            if alnum.istitle()
            else "A" if alnum.isupper() else str(alnum.isdigit())
        )
    )
    shape = "\n" * ("\n" in segment) + LETTERS_AND_DIGITS.sub(case, word)
    hashes = (
        xxh32_intdigest((alnum.lower() or word).encode()),
        xxh32_intdigest(shape.encode()) % SHAPES,
    )
    return pack("<IHH", *hashes, min(len(alnum), LENGTHS - 1))


def _build_passage_bags(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Bags]]:
    """Split each text into a bag of passages of `PASSAGE_WORDS` words; a text without words has one empty passage.

    A passage's features are its length and normalized histograms of word shape, word length, and
    distance to the word's previous occurrence in the passage, bucketed by powers of two.
    """
    encoder = SegmentEncoder(
        boundaries_before_spaces(), _encode_word_features, WORD_DTYPE
    )
    for chunk in iter_chunks(batches):
        words, offsets = encoder(chunk["text"])
        passage_offsets, bag_offsets = split_runs(offsets, PASSAGE_WORDS)
        sizes, passage_ids = np.diff(passage_offsets), offsets_to_run_ids(
            passage_offsets
        )
        positions = np.arange(len(words)) - passage_offsets[passage_ids]
        gaps = np.diff(
            np.sort(
                (passage_ids << 32 | words["hash"]) * 2 * PASSAGE_WORDS + positions
            ),
            prepend=-PASSAGE_WORDS,
        )
        distances = np.frexp(np.minimum(gaps, PASSAGE_WORDS))[1]
        categoricals = (
            (words["shape"], SHAPES),
            (words["length"], LENGTHS),
            (distances, DISTANCES),
        )
        counts = [
            np.bincount(passage_ids * n + codes, minlength=len(sizes) * n).reshape(
                -1, n
            )
            for codes, n in categoricals
        ]
        features = np.column_stack(
            [np.hstack(counts) / np.maximum(sizes, 1)[:, None], sizes / PASSAGE_WORDS]
        )
        buckets = (words["hash"] % VOCABULARY).astype(np.uint16)
        yield chunk, Bags(
            features.astype(np.float16), buckets, sizes, np.diff(bag_offsets)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> GatedAttention:
    """Train a quality model on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Training uses the full text of a hash-based sample, limited to ``max_rows`` labelled documents and
    ``max_bytes`` bytes. Null labels and labels for unknown documents are ignored, and multiple labels for
    a document are averaged. With no training examples, the model scores every document 0.5.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, bags in _build_passage_bags(batches):
            bag_offsets = lengths_to_offsets(bags.bag_sizes)
            field_offsets = (
                bag_offsets,
                lengths_to_offsets(bags.passage_sizes)[bag_offsets],
                bag_offsets,
            )
            columns = [
                [values[a:b].tobytes() for a, b in pairwise(bounds)]
                for values, bounds in zip(bags, field_offsets)
            ]
            yield pa.record_batch(
                [*columns, chunk["label"]], ["features", "words", "sizes", "label"]
            )

    valid_labels = labels.filter(col("quality").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("label")
    )
    sampled_labels = materialize_with_broadcast_hint(
        bounded_sample(valid_labels, max_rows)
    )
    labelled_docs = materialize(
        docs.select("doc_id", coalesce_to_empty()).join(sampled_labels, "doc_id")
    )
    sample = bounded_sample(labelled_docs, max_rows, octet_length("text"), max_bytes)
    rows = sorted(
        sample.mapInArrow(
            encode_batches, "features binary, words binary, sizes binary, label double"
        ).collect()
    )

    def decode_bag(features: bytes, words: bytes, sizes: bytes) -> Bags:
        features = np.frombuffer(features, np.float16).reshape(-1, NUM_FEATURES)
        sizes = np.frombuffer(sizes, np.int64)
        return Bags(
            features, np.frombuffer(words, np.uint16), sizes, np.array([len(sizes)])
        )

    model = GatedAttention.untrained(NUM_FEATURES, VOCABULARY)
    model.fit(
        [decode_bag(*row[:3]) for row in rows], np.array([row.label for row in rows])
    )
    return model


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), the number of ``passages`` and the ``key_passage`` for each input row.

    ``key_passage`` is the zero-based index of the first passage with the highest attention weight. The score
    depends only on the full text, so identical texts get the same score. Null and empty texts are scored as
    one empty passage.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, bags in _build_passage_bags(batches):
            result = model.forward(bags)
            offsets = lengths_to_offsets(bags.bag_sizes)
            key_passages = (
                np.lexsort((-result.attention, offsets_to_run_ids(offsets)))[
                    offsets[:-1]
                ]
                - offsets[:-1]
            )
            columns = {
                "score": result.scores.round(9),
                "passages": bags.bag_sizes,
                "key_passage": key_passages,
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = docs.select("doc_id", coalesce_to_empty())
    return texts.mapInArrow(
        score_batches,
        f"doc_id {texts.dtypes[0][1]}, score double, passages long, key_passage long",
    )
