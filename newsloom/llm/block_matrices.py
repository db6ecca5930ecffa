"""Conversion between rows of vectors and MLlib's ``BlockMatrix``.

PySpark's wrapper serializes blocks from a Python RDD element by element, and does not expose the option that splits
a product's inner dimension. Blocks are therefore built in Arrow and passed to MLlib as a DataFrame, using the same
two JVM calls as the wrapper.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, posexplode, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.actions import run_with_metrics
from newsloom.batches import windows
from newsloom.folders import materialize
from newsloom.llm.corpus import stored

BLOCK_VALUES = 1 << 19
WAVE_BLOCKS = 1 << 16
DENSE = 1


@dataclass(frozen=True)
class BlockBatch:
    """The blocks for one matrix product. Bounded in size because MLlib keeps a routing entry per block on the driver.

    Attributes:
        table: One row per ``block``, indexed from 0. ``values`` holds its ``size`` vectors, and ``carried`` holds the
            passthrough data of its rows: first those with a valid vector, then those without.
        block_rows: The maximum number of vectors per block.
    """

    table: DataFrame
    blocks: int
    block_rows: int
    rows: int

    def centred(
        self, centre: np.ndarray, row: str, column: str, grid: tuple[int, int]
    ) -> JavaObject:
        """Build a matrix of the vectors minus ``centre``, placing blocks by the ``row`` and ``column`` SQL expressions."""
        indexed_blocks = self.table.where("size > 0").selectExpr(
            f"{row} AS row", f"{column} AS column", "values"
        )

        def build_centred_block(values: bytes) -> np.ndarray:
            return np.frombuffer(values).reshape(-1, len(centre)) - centre

        return build_block_matrix(
            indexed_blocks, build_centred_block, (self.block_rows, len(centre)), grid
        )


@dataclass(frozen=True)
class RowBlocks:
    """Fixed-dimension vectors, materialized once so that their positions are stable across passes.

    Attributes:
        waves: One or more batches of whole partitions. A batch ends with the first partition at which the
            cumulative block count reaches a multiple of `WAVE_BLOCKS`.
    """

    waves: list[BlockBatch]
    rows: int
    mean: np.ndarray

    @classmethod
    def of(
        cls, rows: DataFrame, dimensions: int, block_values: int = BLOCK_VALUES
    ) -> "RowBlocks":
        """Pack rows of ``vector`` and ``carried`` into blocks within each partition, in one pass without a shuffle."""
        block_rows = max(1, block_values // dimensions)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_index, chunk in enumerate(windows(batches, block_rows)):
                values, is_valid = _filter_valid_vectors(chunk["vector"], dimensions)
                valid_first = chunk["carried"].take(
                    np.argsort(~is_valid, kind="stable")
                )
                passthrough = pa.ListArray.from_arrays([0, len(chunk)], valid_first)
                payload = {
                    "sums": [values.sum(axis=0)],
                    "values": [values.tobytes()],
                    "carried": passthrough,
                }
                yield pa.record_batch(
                    {"number": [block_index], "size": [len(values)], **payload}
                )

        schema = StructType.fromDDL(
            "number long, size long, sums array<double>, values binary"
        )
        table = stored(
            rows.mapInArrow(
                pack_blocks,
                schema.add(rows.selectExpr("array(carried) AS carried").schema[0]),
            )
        )
        sums = table.select(posexplode("sums")).groupBy("pos").sum("col").collect()
        block_batches = list(_iter_block_batches(table, block_rows))
        count = sum(batch.rows for batch in block_batches)
        return cls(
            block_batches,
            count,
            np.array([total for _, total in sorted(sums)]) / max(count, 1),
        )


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of length ``dimensions`` as matrix rows, and a boolean mask selecting them."""
    has_expected_length = vectors.value_lengths().fill_null(0).to_numpy() == dimensions
    values = (
        vectors.filter(has_expected_length)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    is_finite = np.isfinite(values).all(axis=1)
    is_valid = np.zeros(len(vectors), bool)
    is_valid[has_expected_length] = is_finite
    return values[is_finite], is_valid


def _iter_block_batches(table: DataFrame, block_rows: int) -> Iterator[BlockBatch]:
    """Yield the stored blocks in batches, with consecutive block indices within each batch."""
    # File names contain the id of the partition that wrote them, so each batch's filter prunes other batches' files.
    table = table.selectExpr(
        "*", "bigint(split_part(_metadata.file_name, '-', 2)) AS part"
    )
    # One row per partition, so this stays small regardless of the number of vectors.
    partitions = table.groupBy("part").agg(
        F.count("*").alias("blocks"), F.sum("size").alias("rows")
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(Window.orderBy("part"))
        for name in ("blocks", "rows")
    }
    partitions = partitions.withColumns(running_totals).withColumn(
        "first", expr("blocks_so_far - blocks")
    )
    end_expr = "struct(part + 1, blocks_so_far, rows_so_far)"
    batch_ends_expr = f"collect_set(if(first DIV {WAVE_BLOCKS} < blocks_so_far DIV {WAVE_BLOCKS}, {end_expr}, NULL))"
    partitions, metrics = run_with_metrics(
        partitions, materialize, ends=batch_ends_expr, last=f"max({end_expr})"
    )

    origin = (0, 0, 0)
    for start, end in pairwise(
        [origin, *sorted({*metrics.ends, metrics.last or origin})]
    ):
        batch_df = table.where(f"part >= {start[0]} AND part < {end[0]}").join(
            broadcast(partitions), "part"
        )
        batch_df = batch_df.selectExpr(
            f"first + number - {start[1]} AS block", "size", "values", "carried"
        )
        yield BlockBatch(batch_df, end[1] - start[1], block_rows, end[2] - start[2])


def build_block_matrix(
    indexed_blocks: DataFrame,
    build_block: Callable[..., np.ndarray],
    block_shape: tuple[int, int],
    grid: tuple[int, int],
) -> JavaObject:
    """Build a ``BlockMatrix`` with a block at each ``row`` and ``column``. Missing blocks are zero.

    The remaining columns are passed to ``build_block`` as keyword arguments.
    """
    schema = StructType.fromDDL("place struct<row: long, column: long>").add(
        "matrix", MatrixUDT()
    )
    arrow_schema = to_arrow_schema(schema)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (fields,) = batch.slice(i, 1).to_pylist()
                block_index = {"row": fields.pop("row"), "column": fields.pop("column")}
                block = build_block(**fields)
                metadata = {
                    "type": DENSE,
                    "numRows": block.shape[0],
                    "numCols": block.shape[1],
                    "isTransposed": False,
                }
                matrix = {**metadata, "values": block.ravel("F")}
                yield pa.RecordBatch.from_pylist(
                    [{"place": block_index, "matrix": matrix}], arrow_schema
                )

    blocks, (height, width), (grid_rows, grid_cols) = (
        indexed_blocks.mapInArrow(build_blocks, schema),
        block_shape,
        grid,
    )
    return callMLlibFunc(
        "createBlockMatrix",
        blocks,
        height,
        width,
        grid_rows * height,
        grid_cols * width,
    )


def blocks_to_dataframe(matrix: JavaObject) -> DataFrame:
    """Return the ``row``, ``column`` and column-major ``values`` of each block of a matrix product."""
    blocks = callMLlibFunc("getMatrixBlocks", matrix).toDF("place", "matrix")
    return blocks.select("place.*", unwrap_udt("matrix")["values"]).toDF(
        "row", "column", "values"
    )
