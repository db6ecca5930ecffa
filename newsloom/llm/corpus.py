"""Helpers for identifying, filtering, sampling and materializing the rows of a corpus."""

from collections.abc import Callable
from functools import wraps
from itertools import accumulate
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bool_or,
    broadcast,
    coalesce,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from newsloom.folders import materialize, create_scratch_dir, repartition_if_small
from newsloom.session import SMALL_ARROW_BATCH_CONF, configured

Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 500_000
BITMAP_BITS = 1 << 15
BITS_PER_ID = 64
MAX_BITMAPS = 1 << 14
SAMPLE_HASH_RANGE = 1 << 62


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{tables_dir}/{name}.parquet"))


def coalesce_to_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit("")).alias(column)


def identity() -> Column:
    """Return the document key, a non-null struct that sorts by ``doc_id`` with null ids last."""
    fields = (
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("version"),
    )
    return struct(*fields)


def in_small_batches(operator: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate an operator so that the Spark jobs it runs send text to Python in small Arrow batches.

    A batch size set on the session takes precedence, and the session config is restored on return. Results are unaffected.
    """

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> Result:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with configured(df.sparkSession, SMALL_ARROW_BATCH_CONF):
            return operator(*args, **kwargs)

    return wrapper


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select only the ``identity`` and ``text`` of each document."""
    return docs.select(identity().alias("identity"), coalesce_to_empty())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_with_broadcast_hint(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows."""
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def joined(
    docs: DataFrame, lookup: DataFrame, how: str, weight: Column | int = 1
) -> DataFrame:
    """Join documents to a narrow lookup table on ``identity``, with a 'left', 'left_semi' or 'left_anti' join.

    The lookup is broadcast if its total ``weight`` is at most `MAX_BROADCAST_ROWS`. Otherwise, a bitmap filter on its
    ids (at most 64 MB) keeps documents that cannot match out of the shuffle. All documents are shuffled only if the
    lookup has more rows than the filter has bits.
    """
    join_key = unique_column_name(docs, "identity")
    lookup = materialize(lookup.withColumnRenamed("identity", join_key))
    count, total_weight = lookup.agg(
        F.count("*"), zeroifnull(F.sum(lit(weight)))
    ).first()
    join_condition = identity() == col(join_key)
    if total_weight <= MAX_BROADCAST_ROWS:
        return docs.join(broadcast(lookup), join_condition, how).drop(join_key)
    if count > MAX_BITMAPS * BITMAP_BITS:
        return docs.join(lookup.hint("merge"), join_condition, how).drop(join_key)
    candidates, non_candidates = _screened(
        docs, lookup.select(col(join_key)["doc_id"].alias("doc_id")), count
    )
    result = candidates.join(lookup.hint("merge"), join_condition, how).drop(join_key)
    return (
        result
        if how == "left_semi"
        else result.unionByName(non_candidates, allowMissingColumns=True)
    )


def _screened(
    docs: DataFrame, ids: DataFrame, num_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents with a bitmap filter into those whose ``doc_id`` may be in ``ids`` and those that cannot match."""
    num_bitmaps = min(MAX_BITMAPS, num_ids * BITS_PER_ID // BITMAP_BITS + 1)
    id_hash = xxhash64(col("doc_id").cast("string"))
    bucket_id = pmod(shiftright(id_hash, 32), num_bitmaps)
    bit = pmod(id_hash, BITMAP_BITS).cast("int")
    bucket_col = unique_column_name(docs, "bucket")
    bitmap_col = unique_column_name(docs, "bitmap")
    bit_positions = ids.select(
        bucket_id.alias(bucket_col), bit.cast("long").alias("bit")
    ).repartition(bucket_col)
    bitmaps = broadcast(
        materialize(
            bit_positions.groupBy(bucket_col).agg(
                bitmap_construct_agg("bit").alias(bitmap_col)
            )
        )
    )
    byte = conv(F.hex(substring(bitmap_col, shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = (bucket_id == col(bucket_col)) & (getbit(byte, bit % 8) == 1)
    return docs.join(bitmaps, is_set, "left_semi"), docs.join(
        bitmaps, is_set, "left_anti"
    )


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the kept documents, deduplicated. ``keep_flags`` has an ``identity`` and ``kept`` row per row of ``docs``."""
    doc_stats = keep_flags.groupBy("identity").agg(
        bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    dropped_or_duplicated = materialize(doc_stats.filter("NOT kept OR copies > 1"))
    unique_docs = joined(docs, dropped_or_duplicated.select("identity"), "left_anti")
    duplicate_keys = dropped_or_duplicated.filter("kept").select("identity")
    if not duplicate_keys.count():
        return unique_docs
    return unique_docs.union(
        joined(docs, duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )


@in_small_batches
def stored(rows: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as compressed Parquet in the shared checkpoint directory."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bounded_sample(
    rows: DataFrame, max_rows: int, size: Column | int = 0, max_size: int = 0
) -> DataFrame:
    """Sample distinct, whole rows by hash, up to ``max_rows`` rows and, if given, a total ``size`` of ``max_size``.

    The sample is deterministic and independent of row order and partitioning.
    """
    row_hash = pmod(xxhash64(*rows.columns), lit(SAMPLE_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(rows.count(), 1))
    candidates = materialize(
        rows.filter(
            (row_hash < int(fraction * SAMPLE_HASH_RANGE)) & (lit(size) <= max_size)
        ).distinct()
    )
    hash_stats = sorted(
        candidates.groupBy(row_hash).agg(F.count("*"), F.sum(lit(size))).collect()
    )
    running_totals = zip(
        hash_stats,
        accumulate(row[1] for row in hash_stats),
        accumulate(row[2] for row in hash_stats),
    )
    cutoff = next(
        (
            row[0]
            for row, count, total in running_totals
            if count > max_rows or total > max_size
        ),
        SAMPLE_HASH_RANGE,
    )
    return candidates.filter(row_hash < cutoff).repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
