"""Tiling for time-windowed similarity joins, as a band join between two time-sorted sides.

Time is divided into buckets (``tick``), each a small fraction of the window. One aggregation computes each bucket's
row count and min and max timestamps. Consecutive buckets are packed into a block, while a skewed bucket, such as one
containing a publishing slot, is hash-partitioned by id across several blocks. Each row is then replicated only to
the blocks that have buckets within the window of its own bucket.
"""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from newsloom.functions.times import MICROSECOND, period_index
from newsloom.similarity.matching import LEFT, RIGHT

BUCKETS_PER_WINDOW = 64
MAX_TICKS = 100_000
ROUTE_COLUMNS = (
    "side",
    "tick",
    "first_block",
    "blocks",
    "first_partner",
    "last_partner",
)


class TimeBucket(NamedTuple):
    side: int
    number: int
    rows: int
    earliest: int
    latest: int


class Timeline(NamedTuple):
    """Histogram of both sides' rows over time, with at most `MAX_TICKS` buckets."""

    window: timedelta
    tick_length: timedelta
    ticks: list[TimeBucket]

    @classmethod
    def of(cls, rows: DataFrame, window: timedelta) -> "Timeline":
        bucket_width = max(window // BUCKETS_PER_WINDOW, MICROSECOND)
        while True:
            grouped = rows.filter("at IS NOT NULL").groupBy(
                "side", period_index(col("at"), bucket_width)
            )
            bucket_stats = grouped.agg(count("*"), F.min("at"), F.max("at")).take(
                MAX_TICKS + 1
            )
            if len(bucket_stats) <= MAX_TICKS:
                return cls(
                    window, bucket_width, sorted(map(TimeBucket._make, bucket_stats))
                )
            bucket_width *= 16


class Band:
    """Partitioning of a timeline into blocks, and the block pairs to compare.

    Attributes:
        routes: Maps each bucket with join candidates to its own blocks and its partner blocks on the other side.
        blocks: Number of blocks on the left and right sides.
        copies: Number of rows to shuffle after replication.
        tiles: Number of tile ids; a few may be unused.
    """

    def __init__(self, timeline: Timeline, block_rows: int):
        self.timeline = timeline
        window = timeline.window // MICROSECOND
        left, right = (
            [bucket for bucket in timeline.ticks if bucket.side == side]
            for side in (LEFT, RIGHT)
        )
        overlaps = _find_overlapping_buckets(
            left, right, window, 0
        ) | _find_overlapping_buckets(right, left, 0, window)
        block_ranges = {}
        for buckets in (left, right):
            block_ranges |= _assign_block_ranges(
                [bucket for bucket in buckets if bucket in overlaps], block_rows
            )
        self.blocks = tuple(
            max(
                (
                    blocks.stop
                    for bucket, blocks in block_ranges.items()
                    if bucket.side == side
                ),
                default=0,
            )
            for side in (LEFT, RIGHT)
        )
        self.routes = {
            bucket: (
                block_ranges[bucket],
                range(block_ranges[first].start, block_ranges[last].stop),
            )
            for bucket, (first, last) in overlaps.items()
        }
        self.copies = sum(
            bucket.rows * len(partners) for bucket, (_, partners) in self.routes.items()
        )

        first_partners = {}
        num_left_blocks = 0
        self._breadth = 1
        for blocks, partners in (
            route for bucket, route in self.routes.items() if bucket.side == LEFT
        ):
            self._breadth = max(
                self._breadth,
                partners.stop - first_partners.setdefault(blocks, partners.start),
            )
            num_left_blocks = blocks.stop
        self.tiles = num_left_blocks * self._breadth

    def dealt_to_blocks(self, rows: DataFrame) -> DataFrame:
        """Add ``block``, ``first_partner`` and ``last_partner``, dropping rows whose bucket has no join candidates."""
        routes = [
            dict(
                zip(
                    ROUTE_COLUMNS,
                    (
                        bucket.side,
                        bucket.number,
                        blocks.start,
                        len(blocks),
                        partners[0],
                        partners[-1],
                    ),
                )
            )
            for bucket, (blocks, partners) in self.routes.items()
        ]
        routing_table = pa.Table.from_pylist(
            routes, pa.schema(dict.fromkeys(ROUTE_COLUMNS, pa.int64()))
        )
        return (
            rows.withColumn("tick", period_index(col("at"), self.timeline.tick_length))
            .join(
                broadcast(rows.sparkSession.createDataFrame(routing_table)),
                ["side", "tick"],
            )
            .selectExpr(
                *rows.columns,
                "first_block + pmod(xxhash64(id), blocks) AS block",
                "first_partner",
                "last_partner",
            )
        )

    def copied_to_tiles(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per partner block and add the corresponding ``tile`` id."""
        tile_expr = f"{{}} * {self._breadth} + {{}} % {self._breadth}".format
        replicated = self.dealt_to_blocks(rows).selectExpr(
            "*", "explode(sequence(first_partner, last_partner)) AS partner"
        )
        return replicated.selectExpr(
            *rows.columns,
            f"if(side = {LEFT}, {tile_expr('block', 'partner')}, {tile_expr('partner', 'block')}) AS tile",
        )


def _find_overlapping_buckets(
    buckets: list[TimeBucket],
    other_buckets: list[TimeBucket],
    lookback: int,
    lookahead: int,
) -> dict[TimeBucket, tuple[TimeBucket, TimeBucket]]:
    """Map each bucket, extended by ``lookback`` and ``lookahead``, to the first and last other bucket it overlaps."""
    overlaps = {}
    for bucket in buckets:
        start = bisect_left(
            other_buckets, bucket.earliest - lookback, key=lambda other: other.latest
        )
        stop = bisect_right(
            other_buckets, bucket.latest + lookahead, key=lambda other: other.earliest
        )
        if start < stop:
            overlaps[bucket] = other_buckets[start], other_buckets[stop - 1]
    return overlaps


def _assign_block_ranges(
    buckets: list[TimeBucket], block_rows: int
) -> dict[TimeBucket, range]:
    """The blocks that each tick's rows are spread over: one that it shares with its neighbours, or several."""
    block_ranges, blocks, capacity = {}, range(0), 0
    for bucket in buckets:
        if bucket.rows > capacity:
            blocks = range(blocks.stop, blocks.stop + ceil(bucket.rows / block_rows))
            capacity = block_rows
        block_ranges[bucket], capacity = blocks, capacity - bucket.rows
    return block_ranges
