"""Connected components of the graph of matching rows."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsloom.actions import Size, materialize_with_size
from newsloom.batches import windows
from newsloom.folders import materialize
from newsloom.relational import salted_lookup_join, size_aware_lookup_join
from newsloom.similarity.matching import Block, MatchRule, Tile
from newsloom.similarity.tiles import map_tiles

EDGES_PER_TASK = 250_000

# Keep selecting representatives while the previous round covered at least this fraction of the remaining rows.
REPRESENTATIVE_FRACTION = 1 / 8


def find_match_components(
    rows: DataFrame,
    rule: MatchRule,
    edges_per_task: int = EDGES_PER_TASK,
    count: int | None = None,
) -> DataFrame:
    """Assign a ``component`` label to every ``id`` that matches at least one other of the ``count`` rows.

    The first contraction round runs in the tiles. A diagonal tile (a block paired with itself) emits one root per
    matched row, however dense the matches are. Other tiles emit only representatives, so a large cluster isn't
    emitted again for every block.
    """

    def contract_tile(tile: Tile) -> Iterator[dict]:
        roots = np.arange(len(tile.ids))
        for matches in tile.matches():
            roots = merge_roots(roots, matches.left, matches.right)
        linked = find_linked_nodes(roots)
        if tile.split and tile.cell_mates is None:
            sides = zip(
                tile.blocks,
                (0, tile.split),
                (linked[linked < tile.split], linked[linked >= tile.split]),
            )
            linked = np.concatenate(
                [
                    offset
                    + _select_representatives(block, nodes - offset, roots[nodes], rule)
                    for block, offset, nodes in sides
                ]
            )
        yield {"id": tile.ids.take(linked), "root": tile.ids.take(roots[linked])}

    memberships, size = materialize_with_size(
        map_tiles(rows, None, rule, contract_tile, "id string, root string", count)
    )
    return assign_member_components(memberships, size, edges_per_task)


def _select_representatives(
    block: Block, indices: np.ndarray, roots: np.ndarray, rule: MatchRule
) -> np.ndarray:
    """Select a subset of a block's row ``indices`` so that every other row matches a selected row with its root."""
    representatives, coverage = [], 1
    while len(indices) and coverage >= REPRESENTATIVE_FRACTION:
        _, first_indices, group_ids = np.unique(
            roots, return_index=True, return_inverse=True
        )
        representatives.append(indices[first_indices])
        indices, roots, group_ids = (
            np.delete(values, first_indices) for values in (indices, roots, group_ids)
        )
        matched = block.sure_matches(indices, representatives[-1][group_ids], rule)
        indices, roots, coverage = (
            indices[~matched],
            roots[~matched],
            matched.sum() / max(len(matched), 1),
        )
    return np.concatenate([*representatives, indices])


def assign_member_components(
    memberships: DataFrame, size: Size, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Deduplicate per-task ``root`` assignments to one row per ``id``, with its other columns and its ``component``."""
    node_columns = memberships.drop("root").columns
    nodes = memberships.groupBy(node_columns).agg(expr("min(root) AS root"))
    labelled = size_aware_lookup_join(
        nodes,
        resolve_root_components(memberships, size.rows, edges_per_task),
        "root",
        "id",
        size,
    )
    return labelled.selectExpr(*node_columns, "nvl(component, root) AS component")


def resolve_root_components(
    memberships: DataFrame, count: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run the remaining rounds of `connected_components` on ``count`` per-task (``id``, ``root``) assignments.

    Returns a ``component`` for every ``root`` that shares an id with another root. If the edges are known to fit in
    one task, a single round is enough and nothing needs to be materialized or counted after it.
    """
    edges = _links(_collect_roots_by_node(memberships))
    if count <= edges_per_task:
        return _contract_edges(edges.coalesce(1), 1, edges_per_task).toDF(
            "root", "component"
        )
    return connected_components(materialize(edges), edges_per_task).toDF(
        "root", "component"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``id`` in the edge columns ``a`` and ``b`` with a ``component``, which is one of its member ids.

    In each round, every task contracts its edges to one root per local component. A node assigned to
    several roots connects them, and those connections are the next round's edges. Roots are chosen by a
    hash that is reseeded every round, so long chains shrink by a constant factor regardless of their ids.
    A node of any degree is shuffled at most once per ``edges_per_task`` edges. For task retries to be
    safe, the edges must have a deterministic order, as materialized or sorted ones do.
    """
    rounds = []
    while True:
        memberships = _contract_edges(edges, len(rounds), edges_per_task)
        rounds.append(materialize(_collect_roots_by_node(memberships)))
        edges = _links(rounds[-1])
        edge_count = edges.count()
        if not edge_count:
            break
        edges = edges.coalesce(ceil(edge_count / edges_per_task))

    components = rounds.pop().selectExpr("id", "roots[0] AS component")
    for node_roots in reversed(rounds):
        node_roots = node_roots.selectExpr("id", "roots[0] AS root")
        labelled = salted_lookup_join(
            node_roots, components.toDF("root", "component"), ["root"], "id"
        )
        components = labelled.selectExpr("id", "coalesce(component, root) AS component")
    return components


def _collect_roots_by_node(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("id").agg(expr("sort_array(collect_set(root)) AS roots"))


def _links(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
    )


def _contract_edges(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in windows(batches, edges_per_task):
            nodes = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            endpoints = nodes.indices.to_numpy()
            hashes = np.empty(len(nodes.dictionary), np.int64)
            hashes[endpoints] = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
            order = np.argsort(hashes)
            roots = merge_roots(
                np.arange(len(order)), *np.split(np.argsort(order)[endpoints], 2)
            )
            ids = nodes.dictionary.take(order)
            yield pa.record_batch({"id": ids, "root": ids.take(roots)})

    id_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS draw_a", f"xxhash64(b, {seed}) AS draw_b"
    )
    return hashed_edges.mapInArrow(contract_partition, f"id {id_type}, root {id_type}")


def find_linked_nodes(roots: np.ndarray) -> np.ndarray:
    """Return the indices of nodes that share their root with at least one other node."""
    return np.flatnonzero(np.bincount(roots)[roots] > 1)


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges between ``a`` and ``b`` and return each node's lowest connected node."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
