"""Detect benchmark items in documents, including copies with altered numbers, names or units.

Texts are encoded as templates (see `newsloom.llm.templates`), and document and benchmark windows are joined by hash.
Each document passage is then aligned with every item it shares a window with, and a matching span counts only if its
slots are consistent. Windows are deduplicated per passage, and items with the same template are grouped into one
*form*, so neither numeric tables nor benchmarks with many variants of an item cause join fan-out.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, min_by, struct

from newsloom.actions import run_with_metrics
from newsloom.folders import materialize
from newsloom.llm.corpus import (
    MAX_BROADCAST_ROWS,
    select_identity_and_text,
    in_small_batches,
    joined,
    coalesce_to_empty,
    materialize_with_broadcast_hint,
)
from newsloom.llm.templates import LITERAL, TemplateEncoder, Template, find_common_spans
from newsloom.llm.texts import iter_chunks
from newsloom.relational import salted_lookup_join

PREFILTER_BITS_PER_WINDOW = 512
MAX_PREFILTER_BITS = 1 << 27
MATCH_COLUMNS = ("item_id", "matched_tokens", "verbatim", "kind", "frequency")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a document to a benchmark item and for classifying the match as a leak.

    Attributes:
        window: Minimum number of tokens in a matching span. Shorter items of any length are matched in full.
        min_tokens: Minimum number of tokens the spans must cover in both texts. Shorter items must be fully covered.
        min_literal_words: Minimum number of non-slot words in a span, since any list of numbers matches any other.
            An item with fewer in total is matched as an *outline*: its whole template must match in a single span.
        distinctive_tokens: Items with fewer tokens are treated as possible common phrases, as are outlines.
        max_phrase_documents: Such an item is a common phrase if more distinct texts than this contain it (as in
            Brown et al., 2020). Common phrases and outlines with no literal words are reported but are not leaks.
    """

    window: int = 8
    min_tokens: int = 13
    min_literal_words: int = 4
    distinctive_tokens: int = 5
    max_phrase_documents: int = 10


@dataclass(frozen=True)
class Screen:
    """A Bloom filter of at most `MAX_PREFILTER_BITS` bits that drops most non-benchmark windows before the join."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, num_windows: int) -> "Screen":
        num_bits = min(
            MAX_PREFILTER_BITS, PREFILTER_BITS_PER_WINDOW << num_windows.bit_length()
        )
        bit_positions = windows.selectExpr(
            "explode(array(shiftright(hash, 36), shiftright(hash, 8))) AS place"
        )
        word_index = expr(f"(place & {num_bits - 1}) DIV 64")
        bit_mask = expr("shiftleft(1L, int(place & 63))")
        indices, values = (
            bit_positions.groupBy(word_index).agg(bit_or(bit_mask)).toArrow().columns
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may occur in the benchmark."""
        candidates = np.flatnonzero(self._has(hashes >> 36))
        return candidates[self._has(hashes[candidates] >> 8)]

    def _has(self, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.words.take(bit_positions >> 6 & len(self.words) - 1)
            >> (bit_positions & 63)
            & 1
        ).astype(bool)


@in_small_batches
def leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The columns are ``identity``, ``item_id``, ``matched_tokens``, ``verbatim``, ``kind`` ('verbatim', 'template' or
    'outline'), ``frequency`` (the number of distinct texts that match in the same way) and ``is_leak``. An item's
    matches are independent of the rest of the benchmark. Duplicate rows count as one document.
    """
    matches = _find_matches(docs, benchmark, rule, every_item=True)
    best = matches.groupBy("identity", "item_id").agg(
        _best_match(struct(*MATCH_COLUMNS, "is_leak")).alias("best")
    )
    return best.select("identity", "best.*")


@in_small_batches
def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, a ``contaminated`` flag and its strongest leak (see `leaks`).

    The leak columns are null for clean documents, and ties resolve to the smallest item id. Three ``ignored_`` columns
    describe the strongest match that is not a leak. Matching ignores case, punctuation and whitespace. Null or empty
    texts and items never match, duplicate items count once, and an empty benchmark leaves all documents clean.
    Duplicating a row does not change its result.
    """
    leak, ignored = (
        _best_match(struct(*MATCH_COLUMNS), condition)
        for condition in ("is_leak", "NOT is_leak")
    )
    best = (
        _find_matches(docs, benchmark, rule)
        .groupBy("identity")
        .agg(leak.alias("leak"), ignored.alias("ignored"))
    )
    flagged = select_identity_and_text(docs).join(
        materialize_with_broadcast_hint(best), "identity", "left"
    )
    ignored = (
        f"ignored.{name} AS ignored_{name}" for name in ("item_id", "kind", "frequency")
    )
    return flagged.selectExpr(
        "identity.doc_id", "leak IS NOT NULL AS contaminated", "leak.*", *ignored
    )


@in_small_batches
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all input columns."""
    return joined(
        docs,
        _find_matches(docs, benchmark, rule)
        .filter("is_leak")
        .select("identity")
        .distinct(),
        "left_anti",
    )


def _best_match(match: Column, condition: str = "true") -> Column:
    return min_by(
        match,
        expr(
            f"if({condition}, struct(NOT is_leak, -matched_tokens, item_id, view), NULL)"
        ),
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    every_item: bool = False,
) -> DataFrame:
    """Match documents to forms, reporting each form's smallest item id, or all its items if ``every_item`` is set."""
    variants, metrics = run_with_metrics(
        _build_item_variants(benchmark, rule),
        materialize,
        tokens="nvl(sum(tokens), 0)",
        lengths="collect_set(length)",
    )

    def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        # Every benchmark lookup table has at most a few rows and bytes per token, so the token count bounds its size.
        if metrics.tokens <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(lookup_df), join_key)
        joined_df = salted_lookup_join(
            materialize(df),
            lookup_df.withColumn("known", lit(True)),
            [join_key],
            "identity",
        )
        return joined_df.filter("known").drop("known")

    forms = materialize(
        variants.groupBy(*variants.drop("item_id").columns).agg(
            expr("min(item_id) AS item_id")
        )
    )
    windows = forms.selectExpr("explode(hashes) AS hash", "form", "bar")
    passages = _extract_candidate_passages(
        select_identity_and_text(docs),
        metrics.lengths,
        Screen.of(windows, metrics.tokens),
    )
    # Deduplicate here so that copies of a heavily repeated row are dropped map-side, before the shuffle.
    passages = materialize(
        passages.dropDuplicates(["identity", "view", "length", "passage"])
    )

    # Filter on each hash's lowest threshold first, so a window shared by many items doesn't fan out if none can match.
    passage_key = ["identity", "view", "length", "passage"]
    hits = passages.selectExpr(*passage_key, "reach", "explode(hashes) AS hash")
    for lookup_df in (windows.groupBy("hash").agg(expr("min(bar) AS bar")), windows):
        hits = join_lookup(hits, lookup_df, "hash").filter("reach >= bar").drop("bar")
    pairs = (
        hits.select(*passage_key, "form")
        .distinct()
        .join(passages.hint("merge"), passage_key)
    )
    pairs = pairs.select(
        "identity", "form", "length", "copies", col("template").alias("found")
    )
    coverage = _compute_coverage(
        join_lookup(pairs, forms.select("form", "kind", "template"), "form"), rule
    )

    # Take the smaller coverage, so a passage repeated in one text counts only as often as it occurs in the other.
    matched_tokens = "int(least(sum(in_document), size(array_distinct(flatten(collect_set(in_item)))))) AS matched_tokens"
    coverage = coverage.groupBy("identity", "form").agg(expr(matched_tokens))
    matches = materialize(
        join_lookup(coverage, forms.select("form", "bar"), "form").filter(
            "matched_tokens >= bar"
        )
    )
    frequencies = matches.groupBy("form").agg(
        expr("count(DISTINCT identity.version) AS frequency")
    )
    is_phrase = f"kind = 'outline' OR tokens < {rule.distinctive_tokens}"
    is_leak = f"NOT ({is_phrase}) OR literals > 0 AND frequency <= {rule.max_phrase_documents} AS is_leak"
    item_metadata = (variants if every_item else forms).join(frequencies, "form")
    item_metadata = item_metadata.selectExpr(
        "form", "item_id", "view", "kind", "view = 0 AS verbatim", "frequency", is_leak
    )
    return join_lookup(matches, item_metadata, "form")


def _build_item_variants(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item verbatim and in every view that adds slots, with its ``form`` and token threshold (``bar``)."""

    def generate_rows(texts: pa.Array, encoder: TemplateEncoder) -> Iterator[dict]:
        literals_by_view = []
        for view, (templates, offsets) in enumerate(encoder.views(texts)):
            items = [
                templates.stretch(start, stop) for start, stop in pairwise(offsets)
            ]
            literals_by_view.append(
                [int((item.back == LITERAL).sum()) for item in items]
            )
            for row_index, (item, num_literals) in enumerate(
                zip(items, literals_by_view[view])
            ):
                if (
                    view == 0
                    or num_literals < literals_by_view[min(view - 1, 1)][row_index]
                ):
                    for length, hashes in item.windows(
                        [min(len(item.tokens), rule.window)], view
                    ):
                        metadata = {
                            "view": view,
                            "tokens": len(item.tokens),
                            "literals": num_literals,
                            "length": length,
                        }
                        yield {
                            "number": row_index,
                            **metadata,
                            "hashes": np.unique(hashes),
                            "template": item.packed(),
                        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TemplateEncoder()
        for chunk in iter_chunks(batches):
            yield from _to_batch_with_source_ids(
                chunk, list(generate_rows(chunk["text"], encoder))
            )

    items = benchmark.select("item_id", coalesce_to_empty())
    columns = "view long, tokens long, literals long, length long, hashes array<long>, template binary"
    return items.mapInArrow(
        encode_batches, f"item_id {items.dtypes[0][1]}, {columns}"
    ).selectExpr(
        "*",
        "xxhash64(view, template) AS form",
        f"if(view = 0, 'verbatim', if(literals < {rule.min_literal_words}, 'outline', 'template')) AS kind",
        f"if(kind = 'outline', tokens, least(tokens, {rule.min_tokens})) AS bar",
    )


def _extract_candidate_passages(
    texts: DataFrame, window_lengths: Sequence[int], prefilter: Screen
) -> DataFrame:
    """Extract the template spans covered by windows that pass the prefilter, per text, view and window ``length``.

    Identical passages in a text are deduplicated and counted in ``copies``. ``reach`` is the total number of tokens
    across all of the text's passages for that view and length.
    """

    def generate_rows(chunk: pa.Array, encoder: TemplateEncoder) -> Iterator[dict]:
        for view, (templates, offsets) in enumerate(encoder.views(chunk)):
            for length, hashes in templates.windows(window_lengths, view):
                for row_index, runs in groupby(
                    _merge_overlapping_windows(
                        prefilter.passing(hashes), length, offsets
                    ),
                    itemgetter(0),
                ):
                    counts = Counter()
                    window_hashes = {}
                    total_tokens = 0
                    for _, first, last in runs:
                        template = templates.stretch(first, last + length).packed()
                        counts[template], total_tokens = (
                            counts[template] + 1,
                            total_tokens + last + length - first,
                        )
                        window_hashes[template] = hashes[first : last + 1]
                    for passage_id, template in enumerate(counts):
                        passage_key = {
                            "number": row_index,
                            "view": view,
                            "length": length,
                            "passage": passage_id,
                        }
                        content = {
                            "hashes": np.unique(window_hashes[template]),
                            "template": template,
                        }
                        yield {
                            **passage_key,
                            "reach": total_tokens,
                            "copies": counts[template],
                            **content,
                        }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TemplateEncoder()
        for chunk in iter_chunks(batches):
            yield from _to_batch_with_source_ids(
                chunk, list(generate_rows(chunk["text"], encoder))
            )

    columns = "view long, length long, passage long, reach long, copies long, hashes array<long>, template binary"
    return texts.mapInArrow(scan_batches, f"identity {texts.dtypes[0][1]}, {columns}")


def _merge_overlapping_windows(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, first window start, last window start) for each run of overlapping windows in a text."""
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_within_text = starts + length <= offsets[text_indices + 1]
    starts = starts[is_within_text]
    text_indices = text_indices[is_within_text]
    is_run_start = np.diff(starts, prepend=-length) >= length
    return zip(
        text_indices[is_run_start].tolist(),
        starts[is_run_start].tolist(),
        starts[np.roll(is_run_start, -1)].tolist(),
    )


def _compute_coverage(pairs: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Align each passage with its form and return the tokens covered by valid matching spans.

    ``in_document`` is the number of covered document tokens, and ``in_item`` lists the covered item positions.
    """

    def generate_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_index, pair in enumerate(batch.drop_columns("identity").to_pylist()):
            passage, item = Template.unpacked(pair["found"]), Template.unpacked(
                pair["template"]
            )
            doc_mask, item_mask = (
                np.zeros(len(template.tokens), bool) for template in (passage, item)
            )
            cumulative_literals = np.append(0, np.cumsum(item.back == LITERAL)).tolist()
            min_literals = rule.min_literal_words if pair["kind"] == "template" else 0
            min_size = len(item_mask) if pair["kind"] == "outline" else 0
            for doc_start, item_start, size in find_common_spans(
                passage, item, pair["length"]
            ):
                if (
                    size >= min_size
                    and cumulative_literals[item_start + size]
                    - cumulative_literals[item_start]
                    >= min_literals
                ):
                    if np.array_equal(
                        passage.stretch(doc_start, doc_start + size).back,
                        item.stretch(item_start, item_start + size).back,
                    ):
                        doc_mask[doc_start : doc_start + size] = item_mask[
                            item_start : item_start + size
                        ] = True
            if item_mask.any():
                coverage = {
                    "in_document": int(doc_mask.sum()) * pair["copies"],
                    "in_item": np.flatnonzero(item_mask),
                }
                yield {"number": row_index, "form": pair["form"], **coverage}

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_batch_with_source_ids(
                batch.select(["identity"]), list(generate_rows(batch))
            )

    identity_type = pairs.schema["identity"].dataType.simpleString()
    return pairs.mapInArrow(
        align_batches,
        f"identity {identity_type}, form long, in_document long, in_item array<long>",
    )


def _to_batch_with_source_ids(
    source: pa.RecordBatch, rows: list[dict]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows as a batch, replacing each row index (``number``) with the id in the source's first column."""
    if rows:
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(
            0, source.column_names[0], source.column(0).take(batch["number"])
        )
