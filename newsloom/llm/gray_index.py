"""Hierarchical Gray-order index that links all 64-bit fingerprints within a given Hamming distance.

Fingerprints that are adjacent in Gray order share many bits. The index stores a group's common bits in a
parent node, as a pattern and a mask, so a search counts those differences once and prunes the whole
subtree when they exceed the maximum distance (Tang et al., EDBT 2015).

To distribute the index, the bits are split into blocks. Each combination of blocks that two close
fingerprints could share defines a blocking key, and the fingerprints are sorted once per combination, by
key and then by Gray rank. Each sort order is split into pages of bounded size. Cross-page searches are only
needed when a key spans several pages, and are limited to pages whose root nodes are close enough.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, pmod, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.batches import windows
from newsloom.folders import materialize
from newsloom.relational import salted_lookup_join
from newsloom.similarity.components import connected_components, merge_roots

FINGERPRINT_BITS = 64
FAN_OUT = 4
PAGE_SIZE = 4096
QUERY_BATCH_SIZE = 256
NUM_SALTS = 32
HOT_KEY_PAGES = 2
KEY_COLUMNS = ["key_mask", "open_key"]
PAGE_SCHEMA = pa.schema(
    {
        "key_mask": pa.int64(),
        "page": pa.int64(),
        "open_key": pa.int64(),
        "pattern": pa.int64(),
        "mask": pa.int64(),
        "codes": pa.binary(),
    }
)


class GrayTree:
    """Search tree for one page, stored level by level from the root to the leaf fingerprints.

    A node's mask holds the bits that all its fingerprints share and that no ancestor's mask covers.
    """

    def __init__(self, codes: np.ndarray):
        self.levels = []
        and_bits = codes
        or_bits = codes
        shared_mask = ~np.zeros_like(codes)
        while len(and_bits) > 1:
            patterns = and_bits
            offsets = np.arange(0, len(and_bits), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, offsets)
            or_bits = np.bitwise_or.reduceat(or_bits, offsets)
            parent_mask = ~(and_bits ^ or_bits)
            self.levels.insert(
                0,
                (patterns, shared_mask & ~parent_mask.repeat(FAN_OUT)[: len(patterns)]),
            )
            shared_mask = parent_mask
        self.levels.insert(0, (and_bits, shared_mask))

    def search(
        self, queries: np.ndarray, max_distance: int, key_mask: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of pairs within ``max_distance`` that match under ``key_mask``."""
        query_idx = np.arange(len(queries))
        node_idx = np.zeros_like(query_idx)
        distances = np.zeros(len(query_idx), np.uint8)
        for depth, (patterns, masks) in enumerate(self.levels):
            if depth:
                node_idx = (node_idx[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query_idx = query_idx.repeat(FAN_OUT)
                distances = distances.repeat(FAN_OUT)
            diff_bits = (
                queries[query_idx] ^ patterns.take(node_idx, mode="clip")
            ) & masks.take(node_idx, mode="clip")
            distances = distances + np.bitwise_count(diff_bits)
            active = np.flatnonzero(
                (distances <= max_distance)
                & (diff_bits & key_mask == 0)
                & (node_idx < len(patterns))
            )
            query_idx = query_idx[active]
            node_idx = node_idx[active]
            distances = distances[active]
        return query_idx, node_idx


def build_key_masks(
    num_fingerprints: int, max_distance: int, page_size: int
) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and longer keys, so that an average key fills at most a quarter of a page.
    """
    num_blocks = max_distance + 1
    while (
        num_blocks < 2 * max_distance + 2
        and 4 * num_fingerprints
        > page_size * 2 ** (FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
    ):
        num_blocks += 1
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    return (
        np.array(
            [sum(key) for key in combinations(masks, num_blocks - max_distance)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def build_index(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build the index pages from a ``fingerprint`` column of distinct values.

    A page is identified by its first fingerprint. It holds either complete keys or part of a single
    ``open_key``, which may span other pages. ``pattern`` and ``mask`` describe its root node.
    """
    masks = lit(build_key_masks(fingerprints.count(), max_distance, page_size)).cast(
        "array<long>"
    )
    return _paginate_entries(
        fingerprints.select("fingerprint", explode(masks).alias("key_mask")),
        page_size,
        all_open=False,
    )


def _paginate_entries(entries: DataFrame, page_size: int, all_open: bool) -> DataFrame:
    """Sort (``key_mask``, ``fingerprint``) rows into pages. With ``all_open``, each page holds a single key."""
    entries = entries.withColumns(
        {"key": expr("fingerprint & key_mask"), "gray_rank": col("fingerprint")}
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    sort_keys = "key_mask", "key", col("gray_rank") < 0, "gray_rank"
    entries = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key_mask", "fingerprint")
    )

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in windows(batches, page_size):
            pages = _iter_pages(
                window["key_mask"].to_numpy(),
                window["fingerprint"].to_numpy(),
                all_open,
            )
            yield pa.RecordBatch.from_pylist(list(pages), PAGE_SCHEMA)

    return materialize(entries.mapInArrow(paginate, from_arrow_schema(PAGE_SCHEMA)))


def _iter_pages(
    masks: np.ndarray, fingerprints: np.ndarray, all_open: bool
) -> Iterator[dict]:
    keys = masks & fingerprints
    key_starts, mask_starts = (
        np.flatnonzero(values[1:] != values[:-1]) + 1 for values in (keys, masks)
    )
    split_points = key_starts if all_open else [*key_starts[:1], *key_starts[-1:]]
    for start, stop in pairwise(sorted({0, *split_points, *mask_starts, len(keys)})):
        codes = fingerprints[start:stop]
        pattern = np.bitwise_and.reduce(codes)
        yield {
            "key_mask": masks[start],
            "page": codes[0],
            "open_key": (
                keys[start] if all_open or start == 0 or stop == len(keys) else None
            ),
            "pattern": pattern,
            "mask": ~(pattern ^ np.bitwise_or.reduce(codes)),
            "codes": codes.tobytes(),
        }


def find_linked_components(
    pages: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a ``component`` label for every ``fingerprint`` within ``max_distance`` of another.

    The first pass searches within each page, and across pages for keys that span at most `HOT_KEY_PAGES`.
    For hot keys, which span more, this already connects most of a large cluster of near-duplicates.
    Any edge still needed has an endpoint outside the key's largest component, so the second pass queries
    the key's pages with only those entries.
    """
    open_pages = pages.where("open_key IS NOT NULL")
    open_pages = materialize(
        salted_lookup_join(
            open_pages, open_pages.groupBy(KEY_COLUMNS).count(), KEY_COLUMNS, "page"
        )
    )
    cold_pages = open_pages.where(f"count <= {HOT_KEY_PAGES}")
    hot_pages = open_pages.where(f"count > {HOT_KEY_PAGES}")
    searches = pages.select("key_mask", "codes", lit(b"").alias("visitors"))
    searches = searches.union(
        _join_candidate_pages(cold_pages, cold_pages, max_distance, "page < other")
    )
    components = connected_components(
        _find_spanning_edges(searches, max_distance)
    ).toDF("fingerprint", "component")
    if hot_pages.isEmpty():
        return components
    components = materialize(components)
    query_pages = _paginate_entries(
        _entries_outside_largest_component(hot_pages, components),
        page_size,
        all_open=True,
    )
    edges = _find_spanning_edges(
        _join_candidate_pages(hot_pages, query_pages, max_distance), max_distance
    ).union(components)
    return connected_components(edges).toDF("fingerprint", "component")


def _entries_outside_largest_component(
    pages: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the entries of open pages that are not in their key's largest component."""

    def explode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_mask, codes in zip(*batch.columns):
                codes = np.frombuffer(codes.as_py(), np.int64)
                yield pa.record_batch(
                    {"key_mask": pa.repeat(key_mask, len(codes)), "fingerprint": codes}
                )

    entries = pages.select("key_mask", "codes").mapInArrow(
        explode_pages, "key_mask long, fingerprint long"
    )
    label_columns = {
        "open_key": expr("fingerprint & key_mask"),
        "component": coalesce("component", "fingerprint"),
    }
    entries = materialize(
        entries.join(components, "fingerprint", "left").withColumns(label_columns)
    )
    component_sizes = entries.groupBy(*KEY_COLUMNS, "component").count()
    largest = component_sizes.groupBy(KEY_COLUMNS).agg(
        expr("max(struct(count, component)).component AS largest")
    )
    remaining = salted_lookup_join(entries, largest, KEY_COLUMNS, "fingerprint").where(
        "component != largest"
    )
    return remaining.select("key_mask", "fingerprint")


def _join_candidate_pages(
    pages: DataFrame, query_pages: DataFrame, max_distance: int, condition: str = "true"
) -> DataFrame:
    """Join each open ``page`` to every query page (``other``) with the same key and a close enough root node."""
    roots, query_roots = (
        df.select(*KEY_COLUMNS, "page", "pattern", "mask")
        for df in (pages, query_pages)
    )
    query_roots = query_roots.toDF(*KEY_COLUMNS, "other", "other_pattern", "other_mask")
    within_distance = (
        f"bit_count((pattern ^ other_pattern) & mask & other_mask) <= {max_distance}"
    )
    # A large cluster of near-duplicates fills many pages of one key, so salt the join to spread it across tasks.
    roots = roots.withColumn("salt", pmod(F.hash("page"), NUM_SALTS))
    query_roots = query_roots.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    pairs = (
        roots.join(query_roots, [*KEY_COLUMNS, "salt"])
        .where(condition)
        .where(within_distance)
    )
    pairs = pairs.join(pages.select("key_mask", "page", "codes"), ["key_mask", "page"])
    pairs = pairs.join(
        query_pages.selectExpr("key_mask", "page AS other", "codes AS visitors"),
        ["key_mask", "other"],
    )
    return pairs.repartition("page", "other").select("key_mask", "codes", "visitors")


def _find_spanning_edges(searches: DataFrame, max_distance: int) -> DataFrame:
    """Run the searches and return edges (``a``, ``b``) with the same connectivity as all matching pairs.

    Each search emits a spanning forest, so a dense cluster of near-duplicates never produces all its pairs.
    """

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield _build_spanning_forest(
                    *(value.as_py() for value in row), max_distance
                )

    return materialize(searches.mapInArrow(search_pages, "a long, b long"))


def _build_spanning_forest(
    key_mask: int, page: bytes, query_page: bytes, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches in ``page`` for ``query_page``, or for itself if that is empty."""
    codes = np.frombuffer(page + query_page, np.uint64)
    num_entries = len(page) // 8
    tree = GrayTree(codes[:num_entries])
    roots = np.arange(len(codes))
    for start in range(num_entries if query_page else 0, len(codes), QUERY_BATCH_SIZE):
        query_idx, entry_idx = tree.search(
            codes[start : start + QUERY_BATCH_SIZE],
            max_distance,
            key_mask % (1 << FINGERPRINT_BITS),
        )
        roots = merge_roots(roots, start + query_idx, entry_idx)
    child_idx = np.flatnonzero(roots != np.arange(len(codes)))
    signed_codes = codes.view(np.int64)
    return pa.record_batch(
        {"a": signed_codes[child_idx], "b": signed_codes[roots[child_idx]]}
    )
