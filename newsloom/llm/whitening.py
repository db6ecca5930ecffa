"""PCA whitening: project embeddings onto their principal components, each scaled to unit variance.

The centred rows form a distributed block matrix X. MLlib multiplies the transpose of X by X to get the scatter matrix,
which is eigendecomposed locally, and then multiplies X by the whitening matrix. The driver holds only d x d matrices
for d-dimensional vectors, plus MLlib's routing table for one batch of blocks: the scatter matrices of the batches can
be summed, and their projections are independent.

MLlib assigns each task a rectangle of the product's blocks, so a single-block product would run as one task, and a
single-column product as only a few. Both products are therefore laid out as grids to balance the work across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, size, struct

from newsloom.functions.vectors import is_finite
from newsloom.llm.block_matrices import (
    BLOCK_VALUES,
    RowBlocks,
    BlockBatch,
    build_block_matrix,
    blocks_to_dataframe,
)
from newsloom.llm.corpus import stored
from newsloom.relational import union_all

BLOCKS_PER_TASK = 8

# A variance below this fraction of the largest, or a standard deviation below this fraction of the mean, is rounding noise.
NOISE_THRESHOLD = 1e-10


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``rows`` vectors. Uses the population covariance (divided by ``rows``).

    Attributes:
        components: Unit eigenvectors of the covariance as columns, each with its largest-magnitude entry positive.
        variances: The corresponding eigenvalues, in descending order.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self,
        df: DataFrame,
        vector_col: str = "embedding",
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Apply the fitted transform to new rows, replacing ``vector_col`` with ``whitened`` as `whiten` does."""
        return _with_whitened(
            df,
            vector_col,
            _to_row_blocks(df, vector_col, len(self.mean), block_values),
            self,
        )


def whiten(
    df: DataFrame,
    vector_col: str = "embedding",
    components: int | None = None,
    block_values: int = BLOCK_VALUES,
    dimensions: int | None = None,
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a `WhiteningModel` on all vectors, and return the transformed DataFrame and the model.

    ``vector_col`` is replaced with ``whitened``, an array of up to ``components`` values. A vector that is null,
    contains a null or non-finite value, or doesn't have the most common size (ties go to the largest) is excluded
    from the fit and gets null. Duplicate rows all count. Zero-variance components can't be scaled and are dropped,
    so a single vector, or copies of one, give an empty array. Components with equal variance are in arbitrary order.

    If ``dimensions`` is given, it is used instead of the most common size, and the input is read only once.
    """
    dimensions = dimensions or infer_dimensions(df, vector_col)
    blocks = _to_row_blocks(df, vector_col, dimensions, block_values)
    mean = blocks.mean if blocks.rows else np.zeros(dimensions)
    scatter_matrices = (
        _compute_scatter_matrix(batch, mean) for batch in blocks.waves if batch.rows
    )
    covariance = sum(scatter_matrices, np.zeros((dimensions, dimensions))) / max(
        blocks.rows, 1
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    above_noise = variances > max(
        NOISE_THRESHOLD * variances[-1], (NOISE_THRESHOLD * np.abs(mean).max()) ** 2
    )
    top_idx = np.flatnonzero(above_noise)[::-1][:components]
    eigenvectors = eigenvectors[:, top_idx] * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0)[top_idx], top_idx]
    )
    model = WhiteningModel(
        blocks.rows, mean, eigenvectors, variances[top_idx], float(covariance.trace())
    )
    return _with_whitened(df, vector_col, blocks, model), model


def infer_dimensions(df: DataFrame, vector_col: str) -> int:
    """Return the most common size of the finite vectors (ties go to the largest), or 1 if there are none."""
    size_counts_df = (
        df.filter(is_finite(vector_col, size(vector_col)))
        .groupBy(size(vector_col).alias("size"))
        .count()
    )
    return size_counts_df.agg(expr("nvl(max(struct(count, size)).size, 1)")).first()[0]


def max_covariance_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity; 0 if no vectors."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
            values = np.column_stack([np.ones(len(batch)), values])
            total += values.T @ values
        if np.ndim(total):
            yield pa.record_batch({"values": [total.ravel()]})

    sums = _sum_matrices(
        df.select("whitened")
        .filter("size(whitened) > 0")
        .mapInArrow(compute_moments, "values array<double>")
    )
    if not sums.size:
        return 0.0
    means = sums / sums[0, 0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _to_row_blocks(
    df: DataFrame, vector_col: str, dimensions: int, block_values: int
) -> RowBlocks:
    passthrough_cols = (
        col(_quote_identifier(name)) for name in _other_columns(df, vector_col)
    )
    passthrough_struct = struct(
        lit(True), *(column.alias(f"_{i}") for i, column in enumerate(passthrough_cols))
    )
    return RowBlocks.of(
        df.select(vector_col, passthrough_struct).toDF("vector", "carried"),
        dimensions,
        block_values,
    )


def _compute_scatter_matrix(batch: BlockBatch, mean: np.ndarray) -> np.ndarray:
    """Compute XᵀX. The left operand's blocks are spread round-robin over groups, giving one partial sum per group."""
    right = batch.centred(mean, "block", "0L", (batch.blocks, 1))
    num_groups = isqrt(min(_num_partitions(right), batch.blocks))
    num_splits = ceil(batch.blocks / num_groups / BLOCKS_PER_TASK)
    left = batch.centred(
        mean,
        "block",
        f"block DIV {num_splits} % {num_groups}",
        (batch.blocks, num_groups),
    )
    return _sum_matrices(
        blocks_to_dataframe(left.transpose().multiply(right, num_splits))
    )


def _project_blocks(batch: BlockBatch, model: WhiteningModel) -> DataFrame:
    """Return the ``values`` of XW per ``block``, by multiplying a square grid of X's blocks by a block diagonal of W."""
    grid_size = isqrt(batch.blocks - 1) + 1
    matrix = model.matrix
    grid = batch.centred(
        model.mean,
        f"block DIV {grid_size}",
        f"block % {grid_size}",
        (grid_size, grid_size),
    )
    diagonal_df = batch.table.sparkSession.range(grid_size, numPartitions=1).selectExpr(
        "id AS row", "id AS column"
    )
    num_splits = ceil(batch.blocks / _num_partitions(grid) / BLOCKS_PER_TASK)
    product = grid.multiply(
        build_block_matrix(
            diagonal_df, lambda: matrix, matrix.shape, (grid_size, grid_size)
        ),
        num_splits,
    )
    return blocks_to_dataframe(product).selectExpr(
        f"bigint(row) * {grid_size} + column AS block", "values"
    )


def _with_whitened(
    df: DataFrame, vector_col: str, blocks: RowBlocks, model: WhiteningModel
) -> DataFrame:
    """Return the passthrough columns, with ``whitened`` replacing the vector column."""
    passthrough_cols = _other_columns(df, vector_col)
    num_components = len(model.variances)

    def transform_batch(batch: BlockBatch) -> DataFrame:
        blocks_df = batch.table.select("block", "size", "carried")
        if batch.rows and num_components:
            blocks_df = blocks_df.join(
                _project_blocks(batch, model).hint("merge"), "block", "left"
            )
            whitened_expr = f"transform(sequence(0, {num_components - 1}), component -> values[component * size + number])"
        else:
            whitened_expr = "CAST(array() AS array<double>)"
        row_expr = f"struct(others, if(number < size, {whitened_expr}, NULL) AS own)"
        exploded_df = blocks_df.selectExpr(
            f"inline(transform(carried, (others, number) -> {row_expr}))"
        )
        return exploded_df.select(
            *(f"others._{i}" for i in range(len(passthrough_cols))), "own"
        )

    # An unevaluated product keeps its routing table in memory, so materialize every batch except the last.
    *earlier_batches, last_batch = blocks.waves
    return union_all(
        [
            *(stored(transform_batch(batch)) for batch in earlier_batches),
            transform_batch(last_batch),
        ]
    ).toDF(*passthrough_cols, "whitened")


def _sum_matrices(matrices_df: DataFrame) -> np.ndarray:
    """Sum the square, symmetric matrices stored as flat arrays in the ``values`` column."""
    entries = (
        matrices_df.select(posexplode("values"))
        .groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")
    )
    return (
        entries.column(1).to_numpy().reshape(isqrt(len(entries)), isqrt(len(entries)))
    )


def _num_partitions(matrix: JavaObject) -> int:
    return matrix.blocks().getNumPartitions()


def _other_columns(df: DataFrame, vector_col: str) -> list[str]:
    return [
        name
        for name in df.columns
        if name.lower() not in (vector_col.lower(), "whitened")
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
