"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a run of lines just long enough to count as a duplicate, and its fingerprint is its minimum
line hash. Two occurrences of a window select the same line, so every repeated run shares a fingerprint.
Only these fingerprints are joined across the corpus. A fingerprint that occurs at several positions is
extended left and right to the bounds of its windows, and positions are matched on the hash of that
extension rather than compared pairwise. Overlapping matches are merged into maximal repeated runs.

64-bit fingerprints can collide across billions of lines, so extensions use a 128-bit hash of each line.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from struct import unpack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    split,
    struct,
    when,
    zip_with,
)

from newsloom.folders import materialize
from newsloom.llm.corpus import (
    unique_column_name,
    select_identity_and_text,
    in_small_batches,
    joined,
    coalesce_to_empty,
)
from newsloom.llm.texts import iter_chunks

LINE_DTYPE = np.dtype(
    [
        ("hash", "<i8"),
        ("check", "<i8"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("words", "<i4"),
    ]
)
ANCHORS_TYPE = pa.list_(pa.struct({"position": pa.int32(), "fingerprint": pa.int64()}))
EXTENSIONS_TYPE = pa.list_(
    pa.struct({"extension": pa.binary(), "first": pa.int32(), "last": pa.int32()})
)


@dataclass(frozen=True)
class WinnowingRule:
    """Minimum size for a run to count as a duplicate: ``min_lines`` non-blank lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("a run needs at least one line and one word")

    def outline(self, text: bytes) -> np.ndarray:
        """Return a record per non-blank line, hashed after stripping whitespace and spanning any following blank lines."""
        lines = [line.strip() for line in text.split(b"\n")]
        records = [
            (
                *unpack("<qq", xxhash.xxh3_128_digest(lines[first])),
                first,
                next_first - 1,
                len(lines[first].split()),
            )
            for first, next_first in pairwise(
                [*(line_no for line_no, line in enumerate(lines) if line), len(lines)]
            )
        ]
        return np.array(records, LINE_DTYPE)

    def windows(self, outline: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (anchor position, start, stop) for the shortest windows that start or end at each line."""
        hashes = outline["hash"].tolist()
        word_offsets = list(accumulate(outline["words"].tolist(), initial=0))
        size = len(hashes)
        reverse_spans = self._spans(
            [word_offsets[-1] - offset for offset in reversed(word_offsets)]
        )
        for start, stop in sorted(
            {
                *self._spans(word_offsets),
                *((size - stop, size - start) for start, stop in reverse_spans),
            }
        ):
            yield min(reversed(range(start, stop)), key=hashes.__getitem__), start, stop

    def _spans(self, word_offsets: Sequence[int]) -> Iterator[tuple[int, int]]:
        start = 0
        for stop, offset in enumerate(word_offsets):
            while (
                stop - start >= self.min_lines
                or offset - word_offsets[start] >= self.min_words
            ):
                yield start, stop
                start += 1


@in_small_batches
def repeated_runs(docs: DataFrame, rule: WinnowingRule = WinnowingRule()) -> DataFrame:
    """Return ``identity`` and ``runs`` (zero-based ``first`` and ``last`` lines) for each document with repeated runs.

    A line is part of a run if it lies in a window that also starts earlier, either in a document with a smaller
    id or in the same document, so the first occurrence of every line is kept. Blank lines are not counted and
    belong to the preceding line. Duplicate rows are treated as one document and do not match each other.
    """
    outlines = materialize(
        _fingerprint_documents(docs, rule).dropDuplicates(["identity"])
    )
    anchors = outlines.select("identity", inline("anchors"))
    first_occurrence = F.min(struct("identity", "position")).alias("place")
    singletons = (
        anchors.groupBy("fingerprint")
        .agg(count("*").alias("places"), first_occurrence)
        .filter("places = 1")
    )
    singletons = singletons.groupBy("place.identity").agg(
        collect_list("place.position").alias("lone")
    )
    shared = array_except("anchors.position", coalesce("lone", array())).alias("shared")
    matched = (
        outlines.join(singletons, "identity", "left")
        .select("identity", "outline", shared)
        .filter("size(shared) > 0")
    )

    extended = materialize(_extend_matches(matched, rule))
    occurrences = extended.selectExpr(
        "identity", "posexplode(extensions.extension) AS (position, extension)"
    )
    originals = occurrences.groupBy("extension").agg(first_occurrence)
    originals = originals.groupBy("place.identity").agg(
        collect_list("place.position").alias("originals")
    )
    duplicate_positions = (
        "array_except(sequence(0, size(extensions) - 1), nvl(originals, array()))"
    )
    duplicate_spans = expr(
        f"transform({duplicate_positions}, position -> extensions[position]) AS spans"
    )
    return _merge_spans(
        extended.join(originals, "identity", "left")
        .select("identity", duplicate_spans)
        .filter("size(spans) > 0")
    )


def _fingerprint_documents(docs: DataFrame, rule: WinnowingRule) -> DataFrame:
    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            outlines, anchors = [], []
            for outline in map(rule.outline, chunk["text"].to_pylist()):
                positions = sorted(
                    {position for position, _, _ in rule.windows(outline)}
                )
                outlines.append(outline.tobytes())
                anchors.append(
                    list(zip(positions, outline["hash"][positions].tolist()))
                )
            columns = {
                "outline": pa.array(outlines, pa.binary()),
                "anchors": pa.array(anchors, ANCHORS_TYPE),
            }
            yield pa.record_batch({"identity": chunk["identity"], **columns})

    texts = select_identity_and_text(docs).withColumn(
        "text", col("text").cast("binary")
    )
    anchors_ddl = "array<struct<position: int, fingerprint: long>>"
    return texts.mapInArrow(
        winnow, f"identity {texts.dtypes[0][1]}, outline binary, anchors {anchors_ddl}"
    )


def _extend_matches(matched: DataFrame, rule: WinnowingRule) -> DataFrame:
    """Return the hash and line range of each window anchored at one of a document's shared fingerprints."""

    def hash_windows(outline: bytes, shared_positions: list[int]) -> list[tuple]:
        lines, shared_positions = np.frombuffer(outline, LINE_DTYPE), set(
            shared_positions
        )
        hashes = np.column_stack([lines["hash"], lines["check"]])
        first_lines = lines["first"].tolist()
        last_lines = lines["last"].tolist()
        return [
            (
                xxhash.xxh3_128_digest(hashes[start:stop]),
                first_lines[start],
                last_lines[stop - 1],
            )
            for position, start, stop in rule.windows(lines)
            if position in shared_positions
        ]

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extensions = list(
                map(
                    hash_windows,
                    batch["outline"].to_pylist(),
                    batch["shared"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "extensions": pa.array(extensions, EXTENSIONS_TYPE),
                }
            )

    extensions_ddl = "array<struct<extension: binary, first: int, last: int>>"
    return matched.mapInArrow(
        extend_batches, f"identity {matched.dtypes[0][1]}, extensions {extensions_ddl}"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans."""
    covered = "array_distinct(flatten(transform(spans, span -> sequence(span.first, span.last)))) AS covered"
    first_lines = "array_except(covered, transform(covered, line -> line + 1)) AS first"
    last_lines = "array_except(covered, transform(covered, line -> line - 1)) AS last"
    boundaries = spans.selectExpr("identity", covered).selectExpr(
        "identity", first_lines, last_lines
    )
    return boundaries.select("identity", arrays_zip("first", "last").alias("runs"))


def drop_repeated_runs(
    docs: DataFrame, rule: WinnowingRule = WinnowingRule()
) -> DataFrame:
    """Remove each row's `repeated_runs` from ``text`` and record them in ``removed_runs``.

    Lines are split on line feeds, and the remaining lines keep their bytes and order. A text with no repeated
    runs is unchanged, even if null, and a text made up entirely of repeated runs becomes empty.
    """
    lines_col = unique_column_name(docs, "lines")
    removed_runs = col("removed_runs")
    runs = repeated_runs(docs, rule).withColumnRenamed("runs", "removed_runs")
    with_runs = joined(
        docs.drop("removed_runs"), runs, "left", weight=F.size(removed_runs)
    )
    with_runs = with_runs.withColumn(
        lines_col, when(removed_runs.isNotNull(), split(coalesce_to_empty(), "\n"))
    )
    retained_slices = zip_with(
        array_prepend(removed_runs["last"], -1),
        array_append(removed_runs["first"], F.size(lines_col)),
        lambda prev_last, next_first: F.slice(
            lines_col, prev_last + 2, next_first - prev_last - 1
        ),
    )
    text = when(removed_runs.isNull(), col("text")).otherwise(
        array_join(flatten(retained_slices), "\n")
    )
    return with_runs.withColumns(
        {"text": text, "removed_runs": coalesce(removed_runs, array())}
    ).drop(lines_col)
