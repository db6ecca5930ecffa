"""Partition an exact similarity join into Spark tasks of bounded size.

No join key can narrow these joins much without losing matches: embeddings have too many dimensions for metric
pruning, and headlines use so few trigrams that prefix filtering keeps most pairs. Instead, the rows of each
group are hashed by id into blocks, or for windowed joins sorted into `newsloom.similarity.bands`, and each task gets
one tile of two blocks. It prefilters the tile with a matrix product and reduces the matches locally. Because
block assignment ignores content, large numbers of duplicates spread across all tasks and cause no skew.

A small join replicates each row to its few tiles. A larger one uses `newsloom.similarity.pairing`, so the
shuffled and materialized bytes grow only linearly with the row count.

Compute cost still grows with the product of the two sides of a group or window.
For full histories, `newsloom.similarity.cells` trades a little recall to avoid that.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil, prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from newsloom.actions import run_with_metrics
from newsloom.folders import materialize
from newsloom.functions.vectors import packed
from newsloom.similarity.bands import Band, Timeline
from newsloom.similarity.matching import BOTH, LEFT, RIGHT, MatchRule, Tile
from newsloom.similarity.pairing import map_block_pairs

MAX_BROADCAST_GROUPS = 1_000_000
MAX_TASKS = 200_000
SMALL_BLOCK_ROWS = 1024
TARGET_UTILIZATION = 0.75
SIDE_COUNT_EXPRS = (
    f"count_if(side != {RIGHT}) AS left_rows",
    f"count_if(side != {LEFT}) AS right_rows",
)

# Packing the vectors takes an extra pass, which pays off once each row is replicated this many times.
MIN_COPIES_TO_PACK = 2
PACKED_VECTOR_DTYPE = ("vector", "binary")

# Above this replication factor, materializing each block once is cheaper.
MAX_COPIES = 4
# The cross join also reads block pairs that it filters out. Reading this many takes about as long as comparing one.
MAX_PAIRS_PER_TILE = 128


class TileLayout(NamedTuple):
    """The execution plan and cost estimates of a join for one block size.

    Attributes:
        copies: Number of rows to shuffle after replicating each row to all of its tiles.
        width: Effective parallelism: the total work divided by the work of the largest tile.
        place: Replicates the rows, adding ``group`` and ``tile`` to each copy.
        blocks: Number of blocks on the left and right sides.
        deal: Adds ``group``, ``block``, ``first_partner`` and ``last_partner`` to each row, without replicating it.
    """

    rows: int
    copies: int
    width: float
    tasks: int
    place: Callable[[DataFrame], DataFrame]
    tiles: int
    blocks: tuple[int, int]
    deal: Callable[[DataFrame], DataFrame]


def map_tiles(
    left: DataFrame,
    right: DataFrame | None,
    rule: MatchRule,
    reduce_tile: Callable[[Tile], Iterable[dict]],
    schema: str,
    row_count: int | None = None,
) -> DataFrame:
    """Apply ``reduce_tile`` to tiles that cover each left-right pair once, or each pair in ``left`` for a self-join.

    For an ungrouped self-join, pass ``row_count`` to avoid counting the rows.
    """
    if right is not None and PACKED_VECTOR_DTYPE in (*left.dtypes, *right.dtypes):
        left, right = _with_packed_vectors(left, rule), _with_packed_vectors(
            right, rule
        )
    if right is None:
        rows = left.withColumn("side", lit(BOTH))
    else:
        rows = left.withColumn("side", lit(LEFT)).unionByName(
            right.withColumn("side", lit(RIGHT)), True
        )

    # Smaller blocks increase parallelism but require more replication.
    block_sizes = [rule.block_rows]
    while (next_size := block_sizes[-1] * 2 // 3) >= SMALL_BLOCK_ROWS:
        block_sizes.append(next_size)
    if right is not None and rule.window is not None:
        layouts = _plan_band_layouts(rows, block_sizes, rule)
    elif "group" in rows.columns:
        layouts = _plan_group_layouts(rows, block_sizes, triangle=right is None)
    else:
        counts = (
            rows.selectExpr(*SIDE_COUNT_EXPRS).collect()[0]
            if row_count is None
            else (row_count, row_count)
        )
        layouts = [
            _plan_grid_layout(*counts, block_rows, triangle=right is None)
            for block_rows in block_sizes
        ]
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    layout = next(
        (
            layout
            for layout in layouts
            if layout.width >= TARGET_UTILIZATION * num_cores
        ),
        layouts[-1],
    )
    if "vector" in rows.columns and layout.copies >= MIN_COPIES_TO_PACK * layout.rows:
        rows = _with_packed_vectors(rows, rule)
    if (
        layout.copies > MAX_COPIES * layout.rows
        and prod(layout.blocks) <= MAX_PAIRS_PER_TILE * layout.tiles
    ):
        return map_block_pairs(
            layout.deal(rows), layout.blocks, right is None, rule, reduce_tile, schema
        )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tile := Tile.of(pa.Table.from_batches(batches), rule):
            yield from map(pa.record_batch, reduce_tile(tile))

    # Assign a group's tiles to tasks round-robin; hash partitioning would give some tasks several and others none.
    num_tasks = min(max(1, layout.tasks), MAX_TASKS)
    tiled_df = layout.place(rows).withColumn(
        "task", F.expr(f"int(pmod(hash(group) + tile, {num_tasks}))")
    )
    return (
        tiled_df.repartitionById(num_tasks, "task")
        .groupBy("task", "group", "tile")
        .applyInArrow(process_tile, schema)
    )


def _with_packed_vectors(rows: DataFrame, rule: MatchRule) -> DataFrame:
    return (
        rows
        if PACKED_VECTOR_DTYPE in rows.dtypes
        else rows.withColumn("vector", packed("vector", rule.dimensions))
    )


def _plan_band_layouts(
    rows: DataFrame, block_sizes: list[int], rule: MatchRule
) -> list[TileLayout]:
    timeline = Timeline.of(rows, rule.window)
    row_count = sum(tick.rows for tick in timeline.ticks)

    def replicate_rows(band: Band, df: DataFrame) -> DataFrame:
        return band.copied_to_tiles(df).selectExpr("*", "0 AS group")

    def assign_blocks(band: Band, df: DataFrame) -> DataFrame:
        return band.dealt_to_blocks(df).selectExpr("*", "0 AS group")

    def build_layout(band: Band) -> TileLayout:
        replicate = partial(replicate_rows, band)
        assign = partial(assign_blocks, band)
        return TileLayout(
            row_count,
            band.copies,
            band.tiles,
            band.tiles,
            replicate,
            band.tiles,
            band.blocks,
            assign,
        )

    return [build_layout(Band(timeline, block_rows)) for block_rows in block_sizes]


def _plan_grid_layout(
    left_rows: int, right_rows: int, block_rows: int, triangle: bool
) -> TileLayout:
    left_blocks = ceil(left_rows / block_rows)
    right_blocks = ceil(right_rows / block_rows)
    if triangle:
        rows = left_rows
        tiles = left_blocks * (left_blocks + 1) // 2
        copies = left_rows * left_blocks
    else:
        rows = left_rows + right_rows
        tiles = left_blocks * right_blocks
        copies = left_rows * right_blocks + right_rows * left_blocks

    def apply_with_sizes(
        transform: Callable[[DataFrame, int], DataFrame], df: DataFrame
    ) -> DataFrame:
        size_exprs = f"{left_rows}L AS left_rows", f"{right_rows}L AS right_rows"
        return transform(df.selectExpr("*", "0 AS group", *size_exprs), block_rows)

    replicate = partial(apply_with_sizes, _replicate_to_tiles)
    assign = partial(apply_with_sizes, _assign_to_blocks)
    return TileLayout(
        rows,
        copies,
        tiles,
        tiles,
        replicate,
        tiles,
        (left_blocks, right_blocks),
        assign,
    )


def _plan_group_layouts(
    rows: DataFrame, block_sizes: list[int], triangle: bool
) -> list[TileLayout]:
    """Like `_plan_grid_layout`, but per group. Totals are aggregated in Spark to support any number of groups."""

    def build_stats_expr(block_rows: int) -> str:
        right_blocks = f"ceil(right_rows / {block_rows})"
        left_blocks = f"ceil(left_rows / {block_rows})"
        if triangle:
            rows, tiles, copies = (
                "left_rows",
                f"{left_blocks} * ({left_blocks} + 1) div 2",
                f"left_rows * {left_blocks}",
            )
        else:
            rows, tiles = "left_rows + right_rows", f"{left_blocks} * {right_blocks}"
            copies = f"left_rows * {right_blocks} + right_rows * {left_blocks}"
        comparisons = "double(left_rows) * right_rows"
        parallelism = (
            f"try_divide(sum({comparisons}), max(try_divide({comparisons}, {tiles})))"
        )
        totals = ", ".join(
            f"nvl(sum({expr}), 0)"
            for expr in (rows, copies, tiles, left_blocks, right_blocks)
        )
        return f"struct({totals}, nvl({parallelism}, 0))"

    stats_exprs = {
        f"by_{block_rows}": build_stats_expr(block_rows) for block_rows in block_sizes
    }
    counts_df = rows.groupBy("group").agg(*map(F.expr, SIDE_COUNT_EXPRS))
    sizes_df, metrics = run_with_metrics(
        counts_df, materialize, groups="count(1)", **stats_exprs
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism

    def apply_with_sizes(
        transform: Callable[[DataFrame, int], DataFrame], block_rows: int, df: DataFrame
    ) -> DataFrame:
        lookup_df = (
            broadcast(sizes_df) if metrics.groups <= MAX_BROADCAST_GROUPS else sizes_df
        )
        return transform(df.join(lookup_df, "group"), block_rows)

    def build_layout(block_rows: int) -> TileLayout:
        row_count, copies, tiles, left_blocks, right_blocks, parallelism = metrics[
            f"by_{block_rows}"
        ]
        replicate, assign = (
            partial(apply_with_sizes, fn, block_rows)
            for fn in (_replicate_to_tiles, _assign_to_blocks)
        )
        return TileLayout(
            row_count,
            copies,
            parallelism,
            max(num_cores, copies // block_rows),
            replicate,
            tiles,
            (left_blocks, right_blocks),
            assign,
        )

    return list(map(build_layout, block_sizes))


def _assign_to_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row to one block, with a partner range covering all blocks on the other side of its group."""
    return rows.filter("left_rows > 0 AND right_rows > 0").selectExpr(
        "* EXCEPT (left_rows, right_rows)",
        f"pmod(xxhash64(id), ceil(if(side = {RIGHT}, right_rows, left_rows) / {block_rows})) AS block",
        "0 AS first_partner",
        f"ceil(if(side = {RIGHT}, left_rows, right_rows) / {block_rows}) - 1 AS last_partner",
    )


def _replicate_to_tiles(rows: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row once per block that it is compared with. A self-join uses only one triangle of the grid."""
    tile_expr = f"""CASE side
        WHEN {LEFT} THEN block * partners + partner
        WHEN {RIGHT} THEN partner * blocks + block
        ELSE greatest(block, partner) * (greatest(block, partner) + 1) div 2 + least(block, partner) END"""
    side_expr = f"if(side != {BOTH} OR block = partner, side, if(block < partner, {LEFT}, {RIGHT}))"
    return (
        rows.filter("left_rows > 0 AND right_rows > 0")
        .selectExpr(
            "* EXCEPT (left_rows, right_rows)",
            f"ceil(if(side = {RIGHT}, right_rows, left_rows) / {block_rows}) AS blocks",
            f"ceil(if(side = {RIGHT}, left_rows, right_rows) / {block_rows}) AS partners",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), blocks) AS block",
            "explode(sequence(0, partners - 1)) AS partner",
        )
        .withColumns({"tile": F.expr(tile_expr), "side": F.expr(side_expr)})
        .drop("blocks", "partners", "block", "partner")
    )
