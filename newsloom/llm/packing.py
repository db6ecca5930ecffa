"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Each partition packs its own pieces with best-fit decreasing and finalizes its nearly full sequences
locally. Underfull sequences become items in the next level, which combines those of several partitions,
and so on up to the root of the tree. Only the sizes of the underfull sequences are passed between levels.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsloom.batches import windows
from newsloom.folders import materialize
from newsloom.llm.corpus import unique_column_name, coalesce_to_empty, stored
from newsloom.llm.tokenization import cut_pieces, piece_schema, read_tokenizer_file

MIN_FILL_RATIO = 0.998
ITEMS_PER_TASK = 100_000
PACKING_BYTES = 16 << 20
FAN_IN = 8
PARTITION_SHIFT = 33


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign items, largest first, to the bin with the least remaining space that fits them.

    Returns, for each item, its bin ID (the index of the bin's first item), its offset and the bin's final size.
    """
    if not np.all((sizes >= 1) & (sizes <= capacity)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_fit = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill_ratio: float = MIN_FILL_RATIO,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` (contiguous from 0) to rows with a ``length`` of 1 to ``capacity``.

    A sequence is nearly full once it reaches ``min_fill_ratio`` of the capacity. Every row, including
    duplicates, is assigned exactly once and never split; equal lengths are processed in input order. A null
    or out-of-range length raises an error. Sequence IDs are arbitrary. Rows are first packed within their
    existing partitions; see `rebalance_pieces`.

    No task packs much more than ``items_per_task`` items at a time, even if no sequence ever fills up.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return _pack_rows(
        pieces, iter, pieces.schema, capacity, min_fill_ratio, items_per_task
    )


def rebalance_pieces(pieces: DataFrame) -> DataFrame:
    """Repartition pieces evenly before `pack_pieces`. The shuffle is cheap for rows without token IDs.

    If a corpus is partitioned by source or by length, a partition may lack the short pieces needed to fill gaps.
    """
    hash_col = unique_column_name(pieces, "draw")
    num_partitions = pieces.sparkSession.sparkContext.defaultParallelism
    return (
        pieces.repartition(num_partitions)
        .withColumn(hash_col, F.hash("*"))
        .sortWithinPartitions(hash_col)
        .drop(hash_col)
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and pack documents in one Python worker pass, fusing `tokenize_into_pieces` and `pack_pieces`.

    Token IDs are transferred to the JVM only once, and only those of underfull sequences are shuffled.
    """
    texts = docs.select("doc_id", coalesce_to_empty())
    to_pieces = partial(
        cut_pieces, read_tokenizer_file(tokenizer_path), capacity, eos_id
    )
    return _pack_rows(
        texts, to_pieces, piece_schema(docs), capacity, MIN_FILL_RATIO, ITEMS_PER_TASK
    )


def _pack_rows(
    df: DataFrame,
    to_pieces: Callable,
    schema: StructType,
    capacity: int,
    min_fill_ratio: float,
    items_per_task: int,
) -> DataFrame:
    fill_col = unique_column_name(df, "fill")
    min_fill = ceil(min_fill_ratio * capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << PARTITION_SHIFT
        for window in windows(to_pieces(batches), items_per_task, PACKING_BYTES):
            bin_ids, offsets, bin_sizes = best_fit_decreasing(
                window["length"].to_numpy(zero_copy_only=False), capacity
            )
            names = [*window.column_names, "sequence_id", "offset", fill_col]
            yield pa.record_batch(
                [*window.columns, base_id + bin_ids, offsets, bin_sizes], names
            )
            base_id += len(window)

    schema = (
        schema.toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
        .add(fill_col, "long")
    )
    packed = stored(df.mapInArrow(pack_partition, schema))

    underfull = packed.filter(col(fill_col) < min_fill)
    moves = _merge_underfull_bins(
        underfull.filter("offset = 0").select("sequence_id", fill_col),
        capacity,
        min_fill,
        items_per_task,
    )
    move_col = unique_column_name(packed, "move")
    moves = moves.select(
        col("item").alias("sequence_id"), struct("bin", "shift").alias(move_col)
    )
    updates = {
        "sequence_id": col(move_col)["bin"],
        "offset": col("offset") + col(move_col)["shift"],
    }
    underfull = underfull.join(moves, "sequence_id").withColumns(updates).drop(move_col)
    return (
        packed.filter(col(fill_col) >= min_fill).unionByName(underfull).drop(fill_col)
    )


def _merge_underfull_bins(
    bins: DataFrame, capacity: int, min_fill: int, items_per_task: int
) -> DataFrame:
    """Map each underfull bin (``item``) to its final ``bin`` and its offset (``shift``) within that bin."""

    def pack_node(items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        bin_ids, shifts, bin_sizes = best_fit_decreasing(
            items["size"].to_numpy(), capacity
        )
        # Promote the emptiest bins, which benefit most. Capping their number bounds the next level's task size.
        underfull = np.flatnonzero((shifts == 0) & (bin_sizes < min_fill))
        promoted = underfull[
            np.argsort(bin_sizes[underfull], kind="stable")[
                : ceil(items_per_task / FAN_IN)
            ]
        ]
        columns = {
            "node": items["node"],
            "item": items["item"],
            "bin": items["item"].take(bin_ids),
            "shift": shifts,
        }
        return pa.table(
            {
                **columns,
                "fill": bin_sizes,
                "rises": np.isin(np.arange(len(items)), promoted),
            }
        )

    items = bins.toDF("item", "size")
    num_items, max_item_id = items.agg(count("*"), F.max("item")).first()
    num_partitions = ((max_item_id or 0) >> PARTITION_SHIFT) + 1
    num_nodes = max(ceil(num_partitions / FAN_IN), ceil(num_items / items_per_task))
    items, levels = items.withColumn("node", pmod(xxhash64("item"), num_nodes)), []
    while True:
        schema = "node long, item long, bin long, shift long, fill long, rises boolean"
        levels.append(
            materialize(items.groupBy("node").applyInArrow(pack_node, schema))
        )
        if num_nodes == 1:
            break
        items = (
            levels[-1]
            .filter("rises")
            .selectExpr("item", "fill AS size", f"node DIV {FAN_IN} AS node")
        )
        num_nodes = ceil(num_nodes / FAN_IN)

    moves = levels.pop().select("item", "bin", "shift")
    for level in reversed(levels):
        moves = level.join(moves.toDF("bin", "upper_bin", "upper_shift"), "bin", "left")
        moves = moves.selectExpr(
            "item",
            "coalesce(upper_bin, bin) AS bin",
            "shift + zeroifnull(upper_shift) AS shift",
        )
    return moves


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids_expr = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    assembled = packed.groupBy("sequence_id").agg(parts)
    return assembled.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
