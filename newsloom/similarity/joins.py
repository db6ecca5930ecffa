"""Exact similarity joins that return all matching pairs or the top-k matches per row."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc, desc, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from newsloom.actions import ROW_BYTES, Size, materialize_with_size, run_with_metrics
from newsloom.batches import windows
from newsloom.folders import materialize
from newsloom.functions.vectors import packed
from newsloom.relational import filter_by_keys, top_k_per_key
from newsloom.similarity.components import (
    find_linked_nodes,
    assign_member_components,
    merge_roots,
)
from newsloom.similarity.matching import Block, Matches, MatchRule, Tile
from newsloom.similarity.tiles import map_tiles

MATCH_SCHEMA = "id string, match_id string, sim double, trgm double"
BEST_MATCH_SCHEMA = f"{MATCH_SCHEMA}, strength bigint"

# Typical embeddings have a quantization error of 0.01 to 0.02. A much larger one lets most pairs pass the prefilter.
QUANTIZATION_TOLERANCE = 0.05
RESCORE_BATCH_SIZE = 512
PROBE_BATCH_ROWS = 2048

# Every Python worker holds its own copy of a broadcast variable and decodes it again for each batch of rows.
MAX_WORKER_BROADCAST_BYTES = 16 << 20


def find_matching_pairs(
    left: DataFrame, right: DataFrame | None, rule: MatchRule, *carried: str
) -> DataFrame:
    """Return every matching pair of a left row (``id``) and a right row (``match_id``), with both similarity scores.

    The left side's ``carried`` string columns are passed through, which avoids joining a large result back to it.
    """
    return map_tiles(
        left,
        right,
        rule,
        lambda tile: _find_pairs_in_tile(tile, carried),
        _pair_schema(carried),
    )


def find_unordered_pairs(rows: DataFrame, rule: MatchRule) -> DataFrame:
    """Self-join ``rows`` and return every matching pair, with the lower id first."""
    return _normalize_pair_order(find_matching_pairs(rows, None, rule))


def find_pairs_quantized(
    rows: DataFrame,
    rule: MatchRule,
    count: int | None = None,
    quantized: DataFrame | None = None,
) -> DataFrame:
    """Compute `find_unordered_pairs` for ``count`` ungrouped rows, replicating only 8-bit quantized vectors to tiles.

    Pairs of losslessly encoded vectors are scored in their tile. For other pairs that could match within their
    quantization error, a tile emits only one root per row, so large duplicate clusters aren't expanded into pairs
    just to be rescored. The full-precision vectors of those rows are then fetched, once each, and rescored within
    each connected component.

    If ``rows`` is the output of a shuffle, pass the same rows, quantized before that shuffle, as ``quantized``.
    """
    if quantized is None:
        quantized = rows.withColumn(
            "vector", packed("vector", rule.dimensions, QUANTIZATION_TOLERANCE)
        )
    prefiltered, metrics = run_with_metrics(
        map_tiles(
            quantized,
            None,
            rule,
            _prefilter_quantized,
            f"{MATCH_SCHEMA}, rounded boolean",
            count,
        ),
        materialize,
        rows="count(rounded)",
        bytes=f"nvl(sum(if(rounded IS NULL, 0, octet_length(id || match_id) + {2 * ROW_BYTES})), 0)",
    )
    exact_pairs = prefiltered.where("rounded IS NULL").drop("rounded")
    size = Size(*metrics)
    if not size.rows:
        return _normalize_pair_order(exact_pairs)

    memberships = prefiltered.where("rounded IS NOT NULL").selectExpr(
        "id", "match_id AS root", "rounded"
    )
    # Rows in different components never match, so several small components can be batched into one group.
    group = pmod(xxhash64("component"), size.rows // RESCORE_BATCH_SIZE + 1).alias(
        "group"
    )
    members = materialize(
        assign_member_components(memberships, size).select("id", "rounded", group)
    )
    candidates = filter_by_keys(rows, members, "id", size).join(
        size.send(members), "id"
    )
    return _normalize_pair_order(
        exact_pairs.union(
            map_tiles(candidates, None, rule, _rescore_tile, MATCH_SCHEMA)
        )
    )


def _prefilter_quantized(tile: Tile) -> Iterator[dict]:
    """Yield matches between lossless vectors, then each row to rescore with its root and ``rounded`` (lossy) flag."""
    is_lossy = tile.errors > 0
    roots = np.arange(len(tile.ids))
    for matches in tile.matches():
        needs_rescore = is_lossy[matches.left] | is_lossy[matches.right]
        roots = merge_roots(
            roots, matches.left[needs_rescore], matches.right[needs_rescore]
        )
        if not needs_rescore.all():
            exact_matches = matches.take(~needs_rescore)
            yield tile.describe(exact_matches) | {
                "rounded": pa.nulls(len(exact_matches.left), pa.bool_())
            }
    linked = find_linked_nodes(roots)
    nan_scores = np.full(len(linked), np.nan)
    yield tile.describe(Matches(linked, roots[linked], nan_scores, nan_scores)) | {
        "rounded": is_lossy[linked]
    }


def _rescore_tile(tile: Tile) -> Iterator[dict]:
    """Yield full-precision matches for pairs in which at least one vector had quantization error."""
    is_lossy = tile.rows["rounded"].to_numpy()
    for matches in tile.matches():
        yield tile.describe(
            matches.take(is_lossy[matches.left] | is_lossy[matches.right])
        )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(id, match_id) AS id_a", "greatest(id, match_id) AS id_b", "sim", "trgm"
    )


def match_strength_order() -> list[Column]:
    """Return the sort order for matches: the higher of the two scores at nine decimals, then the lowest id."""
    return [desc("strength"), asc("match_id")]


def best_matches(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule,
    k: int = 1,
    group_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` matches for each left row, with their rank in ``place``.

    If ``group_col`` names an int column of the right side, return the top ``k`` for each of its values.
    """
    candidates = map_tiles(
        left,
        right,
        rule,
        lambda tile: _find_top_k_in_tile(tile, k, group_col),
        _best_match_schema(rule, group_col),
    )
    return top_k_per_key(
        candidates, ["id", *_ranking_keys(rule, group_col)], match_strength_order(), k
    )


class MatchTargets:
    """Reusable right side of similarity joins without a time window. ``size`` excludes the vectors.

    If it is small enough to broadcast with its vectors packed, left rows are compared map-side without replication.
    Each worker caches the first decoded block and decodes the others one at a time, so it needs little more memory
    than the broadcast and one tile. Otherwise both sides are tiled, with the same result.
    """

    def __init__(self, rows: DataFrame, size: Size, rule: MatchRule):
        if "vector" in rows.columns and size.fits:
            rows = rows.withColumn("vector", packed("vector", rule.dimensions))
            size = size._replace(bytes=size.bytes + 4 * rule.dimensions * size.rows)
            if not _fits_worker_broadcast(size):
                # The actual size of the vectors is only known after packing, so measure it.
                rows, size = materialize_with_size(rows)
        self._rows, self._rule = rows, rule
        sc = rows.sparkSession.sparkContext
        self._shared = (
            sc.broadcast({"packed": rows.toArrow()})
            if _fits_worker_broadcast(size)
            else None
        )

    def best_for(self, left: DataFrame) -> DataFrame:
        """Return the best match for each left row, omitting rows without a match."""
        if self._shared is None:
            return best_matches(left, self._rows, self._rule).drop("place")
        return self._map_tiles(
            left, _find_best_across_tiles, _best_match_schema(self._rule)
        )

    def pairs_for(self, left: DataFrame, *carried: str) -> DataFrame:
        """Return all matching pairs for the left rows, as in `find_matching_pairs`."""
        if self._shared is None:
            return find_matching_pairs(left, self._rows, self._rule, *carried)

        def find_pairs(tiles: Iterable[Tile]) -> Iterator[dict]:
            for tile in tiles:
                yield from _find_pairs_in_tile(tile, carried)

        return self._map_tiles(left, find_pairs, _pair_schema(carried))

    def _map_tiles(
        self,
        left: DataFrame,
        reducer: Callable[[Iterable[Tile]], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Pair each batch of left rows with every broadcast block and apply ``reducer`` to that batch's tiles."""
        rule, broadcast = self._rule, self._shared

        def iter_blocks(cache: dict) -> Iterator[Block]:
            table = cache["packed"]
            if len(table) and "first" not in cache:
                cache["first"] = Block(table.slice(0, rule.block_rows), rule)
            for start in range(0, len(table), rule.block_rows):
                yield (
                    Block(table.slice(start, rule.block_rows), rule)
                    if start
                    else cache["first"]
                )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers reuse a broadcast value across tasks, so it also serves as a cache.
            cache = broadcast.value
            batch_size = (
                PROBE_BATCH_ROWS
                if len(cache["packed"]) <= rule.block_rows
                else rule.block_rows
            )
            for rows in map(pa.table, windows(batches, batch_size)):
                yield from map(
                    pa.record_batch,
                    reducer(
                        Tile.against(rows, block, rule) for block in iter_blocks(cache)
                    ),
                )

        return left.mapInArrow(match_partition, schema)


def _fits_worker_broadcast(size: Size) -> bool:
    return size.fits and size.bytes <= MAX_WORKER_BROADCAST_BYTES


def best_match_in_block(right: pa.Table, rule: MatchRule) -> Column:
    """Return each row's best match in ``right`` (at most one block), shipped in the UDF closure to avoid a shuffle.

    Input rows must have the same columns as ``right``. The result is a struct, all null if there is no match.
    """
    if right.num_rows > max(rule.block_rows, MatchRule.block_rows):
        raise ValueError(
            f"{right.num_rows} rows are too many to send to every task; use best_matches"
        )
    result_type = DataType.fromDDL(BEST_MATCH_SCHEMA)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def best_match(rows: pa.Array) -> pa.Array:
        left = pa.Table.from_struct_array(rows)
        results = (
            _find_top_k_in_tile(Tile.against(left, Block(right, rule), rule), 1, None)
            if len(right)
            else ()
        )
        best = pa.Table.from_batches(
            (pa.record_batch(columns, arrow_schema) for columns in results),
            arrow_schema,
        )
        return (
            best.take(pc.index_in(left["id"], best["id"]))
            .to_struct_array()
            .combine_chunks()
        )

    return best_match(struct(*right.column_names))


def _ranking_keys(rule: MatchRule, group_col: str | None) -> list[str]:
    """Return the int columns that, together with ``id``, partition the ranking of matches."""
    return ["variant"] * bool(rule.variants) + [group_col] * bool(group_col)


def _best_match_schema(rule: MatchRule, group_col: str | None = None) -> str:
    return ", ".join(
        [BEST_MATCH_SCHEMA, *(f"{name} int" for name in _ranking_keys(rule, group_col))]
    )


def _pair_schema(carried: Sequence[str]) -> str:
    return ", ".join([MATCH_SCHEMA, *(f"{name} string" for name in carried)])


def _find_pairs_in_tile(tile: Tile, carried: Sequence[str]) -> Iterator[dict]:
    for matches in tile.matches():
        yield tile.describe(matches) | {
            name: tile.rows[name].take(matches.left).combine_chunks()
            for name in carried
        }


def _find_best_across_tiles(tiles: Iterable[Tile]) -> Iterator[dict]:
    """Yield the best match for each left row across tiles that share the same left rows."""
    batches_by_variant = defaultdict(list)
    for tile in tiles:
        for best in _find_top_k_in_tile(tile, 1, None):
            batches_by_variant[best["variant"][0] if tile.rule.variants else 0].append(
                pa.record_batch(best)
            )
    for batches in batches_by_variant.values():
        sort_keys = [
            ("id", "ascending"),
            ("strength", "descending"),
            ("match_id", "ascending"),
        ]
        ranked = pa.concat_batches(batches).sort_by(sort_keys)
        first_indices = pc.index_in(ranked["id"].unique(), ranked["id"])
        yield {name: ranked[name].take(first_indices) for name in ranked.column_names}


def _find_top_k_in_tile(tile: Tile, k: int, group_col: str | None) -> Iterator[dict]:
    num_rows = len(tile.ids)
    group_values = (
        tile.rows[group_col].fill_null(0).to_numpy()
        if group_col
        else np.zeros(num_rows, np.int32)
    )
    groups, group_ids = np.unique(group_values, return_inverse=True)
    for variant, matches in tile.variant_matches():
        strength = np.rint(np.fmax(matches.sim, matches.trgm) * 1e9).astype(np.int64)
        partition_keys = (matches.left - matches.left[0]) * len(groups) + group_ids[
            matches.right
        ]
        order = np.argsort(
            (partition_keys * 2**30 - strength) * num_rows
            + tile.id_ranks[matches.right]
        )
        sorted_keys = partition_keys[order]
        # A match is in the top k for its partition key if the match k positions earlier has a different key.
        top_k = np.concatenate(
            [order[:k], order[k:][sorted_keys[k:] != sorted_keys[:-k]]]
        )
        columns = {**tile.describe(matches.take(top_k)), "strength": strength[top_k]}
        if tile.rule.variants:
            columns["variant"] = np.full(len(top_k), variant, np.int32)
        yield (
            {**columns, group_col: group_values[matches.right[top_k]]}
            if group_col
            else columns
        )
