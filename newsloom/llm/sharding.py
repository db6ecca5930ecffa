"""Byte-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only DataFrame functions.

Rows are ordered by a sort key and then by a tie-breaker. Each iteration counts the exact bytes below a
set of candidate boundaries (probes), and refines the probes wherever none is close enough to a splitter's
target. Only the histogram is collected to the driver. The full rows are shuffled once, at the end.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from newsloom.actions import run_with_metrics
from newsloom.folders import materialize
from newsloom.llm.corpus import unique_column_name, coalesce_to_empty

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
NUM_PROBES = 64
TOLERANCE = 0.002
RANGE_TOLERANCE = 0.25
RANGE_BYTES = 2 << 30

Boundary = tuple[int, int]


class Splitter(NamedTuple):
    """A (key, tie-breaker) boundary, or None for the end of the data, with the exact byte and row counts below it."""

    boundary: Boundary | None
    bytes_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` (0-based) and ``slot`` (consecutive 0-based index in the shard).

    Shards are contiguous ranges of ``key``, an integer expression sorted with nulls first. The default is
    a hash of the text, which randomizes the corpus order and keeps identical texts adjacent. Each boundary
    is within ``tolerance`` times the shard size in bytes of its ideal position, or else at the nearest row
    boundary. Rows with equal keys are ordered by a hash of their id, and are split across shards only when
    the tolerance requires it; duplicate rows are never split. With few or very large rows, shards can be empty.

    Each shard is sorted as several ranges, enough to fill the shuffle partitions and keep each within `RANGE_BYTES`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_cols = [unique_column_name(docs, name) for name in ("sort_key", "tie_breaker")]
    partition_col = unique_column_name(docs, "part")
    key = (
        xxhash64(coalesce_to_empty())
        if key is None
        else coalesce(key.cast("long"), lit(LOWEST))
    )
    size = octet_length(coalesce_to_empty()).cast("long") + 1
    rows = docs.withColumns(
        {sort_cols[0]: key, sort_cols[1]: xxhash64("doc_id"), "size": size}
    )

    keys_df = rows.select(*sort_cols, "size").toDF("key", "tie", "size")
    keys_df, metrics = run_with_metrics(keys_df, materialize, bytes="nvl(sum(size), 0)")
    min_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        metrics.bytes / RANGE_BYTES,
    )
    ranges_per_shard = ceil(min_partitions / num_shards)
    num_partitions = num_shards * ranges_per_shard
    tolerances = [
        (
            RANGE_TOLERANCE / num_partitions
            if i % ranges_per_shard
            else tolerance / num_shards
        )
        for i in range(1, num_partitions)
    ]
    splitters = find_splitters(keys_df, tolerances)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = _long_array_literal(
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    )
    rows = _with_boundary_rank(
        rows,
        [splitter.boundary for splitter in splitters if splitter.boundary],
        *sort_cols,
        partition_col,
    )
    slot = (
        slot_offsets[col(partition_col)]
        + row_number().over(Window.partitionBy(partition_col).orderBy(*sort_cols))
        - 1
    )
    shard_cols = {
        "shard": floor(col(partition_col) / ranges_per_shard).cast("int"),
        "slot": slot,
    }
    return (
        rows.repartitionById(num_partitions, partition_col)
        .withColumns(shard_cols)
        .drop(partition_col, *sort_cols)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: Column | None = None
) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(keys_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find splitters that divide rows of ``key``, ``tie`` and ``size`` into partitions of equal byte size.

    Returns one splitter per tolerance, which is its allowed error as a fraction of the total bytes.
    """
    resolved: dict[int, Splitter] = {}
    probes = {(key, LOWEST) for key in _probes_between(LOWEST, HIGHEST)}
    while len(resolved) < len(tolerances):
        cells, edges = _compute_histogram(keys_df, sorted(probes))
        cumulative_bytes = [edge.bytes_below for edge in edges]
        total_bytes = edges[-1].bytes_below
        cells_to_refine = set()
        for i in set(range(len(tolerances))) - set(resolved):
            target = total_bytes * (i + 1) / (len(tolerances) + 1)
            cell_idx = bisect_right(cumulative_bytes, target) - 1
            nearest = min(
                edges[cell_idx : cell_idx + 2],
                key=lambda edge: abs(edge.bytes_below - target),
            )
            if abs(nearest.bytes_below - target) <= tolerances[
                i
            ] * total_bytes or not _subdivide_cell(cells[cell_idx]):
                resolved[i] = nearest
            else:
                cells_to_refine.add(cell_idx)
        probes = {
            edge.boundary
            for cell_idx in cells_to_refine
            for edge in edges[cell_idx : cell_idx + 2]
            if edge.boundary
        }
        probes.update(
            *(_subdivide_cell(cells[cell_idx]) for cell_idx in cells_to_refine)
        )
    return sorted(resolved.values(), key=lambda splitter: splitter.rows_below)


def _compute_histogram(
    keys_df: DataFrame, probes: list[Boundary]
) -> tuple[list[Row], list[Splitter]]:
    """Return the non-empty histogram cells between probes, and splitters at each cell's start and the last one's end."""
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for agg_fn in (F.min, F.max)
        for name in ("key", "tie")
    ]
    total_aggs = F.sum("size").alias("bytes"), count("*").alias("rows")
    cells = sorted(
        _with_boundary_rank(keys_df, probes, "key", "tie", "cell")
        .groupBy("cell")
        .agg(*total_aggs, *min_max_aggs)
        .collect()
    )
    lower_bounds = [(LOWEST, LOWEST), *probes]
    running_totals = (
        accumulate([cell[name] for cell in cells], initial=0)
        for name in ("bytes", "rows")
    )
    return cells, list(
        map(
            Splitter,
            [*(lower_bounds[cell.cell] for cell in cells), None],
            *running_totals,
        )
    )


def _subdivide_cell(cell: Row) -> set[Boundary]:
    """Return probes that subdivide a cell by key, or by tie-breaker if it has only one key."""
    if cell.min_key < cell.max_key:
        return {(key, LOWEST) for key in _probes_between(cell.min_key, cell.max_key)}
    return {(cell.min_key, tie) for tie in _probes_between(cell.min_tie, cell.max_tie)}


def _probes_between(low: int, high: int) -> set[int]:
    return {high - (high - low) * step // NUM_PROBES for step in range(NUM_PROBES)} - {
        low
    }


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _with_boundary_rank(
    rows: DataFrame,
    boundaries: Sequence[Boundary],
    key: str,
    tie_col: str,
    rank_col: str,
) -> DataFrame:
    """Add the number of sorted boundaries at or below each row, using a binary search in generated code."""
    keys, ties = (
        _long_array_literal(boundary[i] for boundary in boundaries) for i in (0, 1)
    )
    rows = rows.withColumn(rank_col, lit(0))
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivot_key, pivot_tie = (
            get(values, col(rank_col) + step - 1) for values in (keys, ties)
        )
        at_or_above_pivot = (col(key) > pivot_key) | (col(key) == pivot_key) & (
            col(tie_col) >= pivot_tie
        )
        rows = rows.withColumn(
            rank_col, col(rank_col) + when(at_or_above_pivot, step).otherwise(0)
        )
    return rows
