"""Skew-resistant join, window and update helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    concat,
    count,
    expr,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.actions import Size, measure_size
from newsloom.bloom import bloom_prefilter
from newsloom.folders import materialize

SALT_BUCKETS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their rank in ``place``.

    For ``k`` up to 1000, Spark limits each map task to ``k`` rows per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {k}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with the same map-side limit as `top_k_per_key`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def filter_by_keys(
    table: DataFrame, rows: DataFrame, key: str | list[str], size: Size | None = None
) -> DataFrame:
    """Semi-join a large table to the keys of ``rows``, filtering it during the scan.

    The keys are broadcast if they are small enough. Otherwise a Bloom filter of them is broadcast, and only rows
    that pass it are shuffled for the exact join. Pass an upper bound as ``size`` to skip measuring the keys.
    """
    keys = rows.select(key)
    size = size or measure_size(keys)
    if size.fits:
        return table.join(broadcast(keys), key, "left_semi")
    return bloom_prefilter(table, keys, size.rows).join(
        keys.distinct(), key, "left_semi"
    )


def exclude_existing_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], size: Size | None = None
) -> DataFrame:
    """Anti-join ``rows`` to a much larger table, prefiltering the table to avoid shuffling all of it."""
    return rows.join(
        filter_by_keys(table.select(keys), rows, keys, size), keys, "left_anti"
    )


def join_wide_table(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    size: Size,
    compact_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Left-join narrow rows of the given ``size`` to a large table with a unique key and wide columns, such as vectors.

    If ``rows`` is small enough, it is broadcast so that no wide column is shuffled. Otherwise the table is
    prefiltered by key, and any ``compact_columns`` replace the wide columns before the shuffle.
    """
    if not size.fits:
        prefiltered = bloom_prefilter(table, rows.select(key), size.rows).withColumns(
            compact_columns or {}
        )
        # Force a sort-merge join: Spark estimates an array at the size of one element and might broadcast this side.
        return rows.join(prefiltered.hint("merge"), key, "left")
    matched_keys = broadcast(filter_by_keys(table.select(key), rows, key, size))
    return union_all(
        [table.join(broadcast(rows), key), rows.join(matched_keys, key, "left_anti")]
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, max_broadcast_rows: int
) -> DataFrame:
    """Left-join ``lookup``, broadcasting it if within ``max_broadcast_rows`` and the size limit, otherwise salting."""
    size = measure_size(lookup)
    if size.rows <= max_broadcast_rows and size.fits:
        return rows.join(broadcast(lookup), key, "left")
    return salted_lookup_join(materialize(rows), lookup.hint("merge"), [key], row_id)


def size_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, size: Size
) -> DataFrame:
    """Left-join ``lookup``, broadcasting it if its upper bound ``size`` is small enough, otherwise salting."""
    return (
        rows.join(broadcast(lookup), key, "left")
        if size.fits
        else salted_lookup_join(rows, lookup, [key], row_id)
    )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], row_id: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to handle skew in ``rows``.

    Adaptive query execution can't split a skewed join whose other side was just aggregated by the join key.
    Rows are salted by ``row_id``, and each lookup row is replicated only to the salt values that its key uses.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(row_id), SALT_BUCKETS))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def update_with_timestamp(
    rows: DataFrame, as_of: datetime, **updates: object
) -> DataFrame:
    """Set the given columns to expressions or literals, and ``updated_at`` to ``as_of``."""
    return rows.withColumns(
        {name: lit(value) for name, value in {**updates, "updated_at": as_of}.items()}
    )


def apply_updates(
    table: DataFrame, updates: DataFrame, as_of: datetime, key: str = "news_id"
) -> DataFrame:
    """Return the table rows that match ``updates``, overwritten with its column values, including nulls."""
    base = table.drop(*(column for column in updates.columns if column != key))
    return update_with_timestamp(base.join(updates, key), as_of)


def with_upsert_action(
    after: DataFrame, before: DataFrame, upserted_keys: DataFrame, key: str
) -> DataFrame:
    """Add an ``action`` column that marks each row after an upsert as inserted, updated or kept."""
    existing = before.select(key, lit("updated").alias("action"))
    actions = (
        upserted_keys.select(key)
        .join(existing, key, "left")
        .fillna({"action": "inserted"})
    )
    return after.join(actions, key, "left").fillna({"action": "kept"})


def with_membership_flag(
    rows: DataFrame, members: DataFrame, output_col: str, key: str = "news_id"
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``members``, whose keys must be unique."""
    return rows.join(
        members.select(key, lit(True).alias(output_col)), key, "left"
    ).fillna({output_col: False})


def labels(**conditions: Column | str) -> Column:
    """Return an array of the names whose conditions (Columns or SQL expressions) are true."""
    predicates = {
        name: expr(cond) if isinstance(cond, str) else cond
        for name, cond in conditions.items()
    }
    # Filtering nulls out of a single array instead would exclude the conditions from code generation.
    return concat(
        *(
            when(cond, lit([name])).otherwise(array())
            for name, cond in predicates.items()
        )
    )


def _partition_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows and add the partition id. Boundaries are sampled, so materialize to keep them stable."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def _with_prefix_aggregate(
    partitioned: DataFrame, partition_agg: Column, combine_func: str
) -> DataFrame:
    """Add ``_carried``, the combined aggregate of all range partitions preceding each row's partition."""
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = partitioned.groupBy("_range").agg(partition_agg.alias("_carried"))
    prefixes = aggregates.withColumn(
        "_carried", call_function(combine_func, "_carried").over(preceding_window)
    )
    # Safe to broadcast: there is one row per shuffle partition, regardless of input size.
    return partitioned.join(broadcast(prefixes), "_range")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number over a total order, without shuffling all rows to a single partition."""
    partitioned = _with_prefix_aggregate(
        _partition_by_range(rows, order_by), count("*"), "sum"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.withColumn(
        output_col, zeroifnull("_carried") + local_row_number
    ).drop("_range", "_carried")


def with_running_max(
    rows: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` of all preceding rows in a total order, without shuffling to a single partition."""
    partitioned = _with_prefix_aggregate(
        _partition_by_range(rows, order_by), F.max(value), "max"
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = greatest(F.max(value).over(preceding_window), "_carried")
    return partitioned.withColumn(output_col, running_max).drop("_range", "_carried")
