"""Build the tiles of a large similarity join by cross joining materialized blocks instead of replicating rows.

Replicating each row to all of its tiles makes the shuffle size quadratic in the input. Here each row is shuffled once,
into its block, and each block is materialized once, as a single row. A cross join of the materialized blocks then
reads two of them per tile and writes nothing.

A task keeps a left block in memory while streaming the right blocks. It therefore sees all or many of a left row's
matches, and can select the best ones before they are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from newsloom.folders import materialize
from newsloom.similarity.matching import LEFT, RIGHT, Block, MatchRule, Tile

# The cross join has one partition per pair of input partitions, and Spark keeps a list of them all.
MAX_PARTITIONS = 512
PAIRS_PER_TASK = 16
TASKS_PER_CORE = 8


def map_block_pairs(
    df: DataFrame,
    block_counts: tuple[int, int],
    is_self_join: bool,
    rule: MatchRule,
    reduce_tile: Callable[[Tile], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_tile`` to each left block paired with each of its partner blocks in the same group.

    Each row of ``df`` has a ``side``, ``group`` and ``block``, and is compared with the blocks from ``first_partner``
    to ``last_partner``. ``block_counts`` is the number of blocks per side. In a self-join, both sides are the same rows.
    """
    if is_self_join:
        left = right = _materialize_blocks(df, block_counts[0])
    else:
        left, right = (
            _materialize_blocks(df.filter(f"side = {side}"), block_counts[side])
            for side in (LEFT, RIGHT)
        )
    partners_df = right.selectExpr(
        "group AS partner_group", "block AS partner", "members AS partner_members"
    )
    pairs_df = left.crossJoin(partners_df.hint("shuffle_replicate_nl")).filter(
        f"group = partner_group AND partner BETWEEN {'block' if is_self_join else 'first_partner'} AND last_partner"
    )

    def build_tile(block: Block, partner_members: pa.ListScalar) -> Tile:
        if partner_members.is_valid:
            return Tile(
                block,
                Block(pa.Table.from_struct_array(partner_members.values), rule, block),
                rule,
            )
        return Tile(block, block, rule)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Consecutive tiles usually share a left block, so cache it to decode it only once.
        cached_key, block = None, None
        for batch in batches:
            for key, members, partner_members in zip(*batch.columns):
                if key.as_py() != cached_key:
                    # Free the previous block's memory before decoding the next one.
                    del block
                    cached_key = key.as_py()
                    block = Block(pa.Table.from_struct_array(members.values), rule)
                yield from map(
                    pa.record_batch, reduce_tile(build_tile(block, partner_members))
                )

    min_tasks = (
        min(block_counts[0] ** 2 // PAIRS_PER_TASK, MAX_PARTITIONS**2)
        if is_self_join
        else min(block_counts[0], MAX_PARTITIONS)
    )
    num_tasks = max(
        TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, min_tasks
    )
    partner_expr = f"if({is_self_join} AND block = partner, NULL, partner_members) AS partner_members"
    tiles_df = pairs_df.selectExpr(
        "struct(group, block) AS key", "members", partner_expr
    )
    return tiles_df.coalesce(num_tasks).mapInArrow(process_partition, schema)


def _materialize_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Materialize one row per block, with its ``members`` and the partner range that covers all of them."""
    num_partitions = min(max(1, num_blocks), MAX_PARTITIONS)
    member_struct = struct(
        *df.drop("side", "block", "first_partner", "last_partner").columns
    )
    assigned_df = df.withColumn(
        "part", expr(f"int(pmod(hash(group) + block, {num_partitions}))")
    )
    grouped = assigned_df.repartitionById(num_partitions, "part").groupBy(
        "part", "group", "block"
    )
    partner_range = expr("min(first_partner) AS first_partner"), expr(
        "max(last_partner) AS last_partner"
    )
    return materialize(
        grouped.agg(collect_list(member_struct).alias("members"), *partner_range)
    )
