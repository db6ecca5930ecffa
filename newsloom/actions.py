"""Helpers for Spark actions: observed metrics, broadcast size estimates and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from newsloom.folders import materialize

Result = TypeVar("Result")

BROADCAST_BYTES = 128 << 20

# Per-row overhead in a broadcast hash table, excluding the row's fields.
ROW_BYTES = 48


class Size(NamedTuple):
    """A DataFrame's row count and estimated broadcast size in bytes."""

    rows: int
    bytes: int

    @property
    def fits(self) -> bool:
        return self.bytes <= BROADCAST_BYTES

    def send(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame of about this size if it is within the broadcast threshold.

        The hint is needed because the planner estimates a batch at the size of its whole source table.
        """
        return broadcast(rows) if self.fits else rows


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], /, **metrics: str
) -> tuple[Result, Row]:
    """Run an action and return its result along with SQL aggregate metrics observed in the same job.

    The action must evaluate every row.
    """
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        )
    )
    return result, Row(**observation.get)


def discard(rows: DataFrame) -> None:
    """Evaluate a DataFrame with the noop sink, only to collect its observed metrics."""
    rows.write.format("noop").mode("overwrite").save()


def measure_size(rows: DataFrame) -> Size:
    """Measure the size of a DataFrame of scalar columns in a single job, without a shuffle."""
    row_sizes_df = rows.selectExpr(f"{_row_bytes_sql(rows)} AS width")
    _, metrics = run_with_metrics(
        row_sizes_df, discard, rows="count(1)", bytes="nvl(sum(width), 0)"
    )
    return Size(*metrics)


def materialize_with_size(rows: DataFrame, *columns: str) -> tuple[DataFrame, Size]:
    """Call `materialize` on a DataFrame and measure the size of the given scalar columns in the same job."""
    materialized_df, metrics = run_with_metrics(
        rows,
        materialize,
        rows="count(1)",
        bytes=f"nvl(sum({_row_bytes_sql(rows, *columns)}), 0)",
    )
    return materialized_df, Size(*metrics)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results. Waits for all to finish before raising."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _row_bytes_sql(rows: DataFrame, *columns: str) -> str:
    dtypes = {
        name: dtype for name, dtype in rows.dtypes if name in columns or not columns
    }
    length_exprs = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in dtypes.items()
        if dtype in ("string", "binary")
    ]
    return " + ".join([f"{ROW_BYTES + 8 * len(dtypes)}L", *length_exprs])
