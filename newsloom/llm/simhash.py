"""Near-duplicate document detection using SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.folders import materialize
from newsloom.llm.corpus import (
    select_identity_and_text,
    in_small_batches,
    select_kept_documents,
)
from newsloom.llm.gray_index import (
    FINGERPRINT_BITS,
    PAGE_SIZE,
    build_index,
    find_linked_components,
)
from newsloom.relational import salted_lookup_join

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, counting duplicates.

    Only A-Z is lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``identity`` and its ``fingerprint`` as a signed 64-bit integer."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "fingerprint": fingerprints.view(np.int64),
                }
            )

    texts_df = select_identity_and_text(docs).withColumn(
        "text", col("text").cast("binary")
    )
    return texts_df.mapInArrow(
        fingerprint_batches,
        texts_df.select("identity").schema.add("fingerprint", "long"),
    )


@in_small_batches
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``identity``, ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id) and ``kept`` (whether this row is that document). The search is exact at any scale. Null and
    blank texts have a fingerprint of zero and are linked like any other. Duplicate rows get the same result,
    and ``component_id`` is null only if every id in the group is null.

    Texts are read once and never shuffled, and fingerprints are deduplicated before indexing.
    """
    return group_by_fingerprint(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance, page_size
    )


def group_by_fingerprint(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute `near_duplicate_groups` from the materialized output of `compute_fingerprints`."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15 bits")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components_df = find_linked_components(
        build_index(distinct_df, max_distance, page_size), max_distance, page_size
    )
    labelled_df = materialize(distinct_df.join(components_df, "fingerprint", "left"))
    linked_df = labelled_df.filter("component IS NOT NULL")
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup_df = salted_lookup_join(
        linked_df, representatives_df, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    lookup_df = lookup_df.union(
        labelled_df.filter("component IS NULL").select("fingerprint", "first")
    )
    return salted_lookup_join(
        fingerprints_df, lookup_df, ["fingerprint"], "identity"
    ).selectExpr(
        "identity",
        "identity.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "identity = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, preserving all columns."""
    return select_kept_documents(
        docs, near_duplicate_groups(docs, shingle_words, max_distance)
    )
