"""Incremental exact deduplication for a corpus that is loaded in batches.

Texts are duplicates if they are identical after removing ASCII whitespace. Each new batch is first
deduplicated internally. Its distinct digests are then checked against the binary fuse filters of each
earlier, immutable snapshot, and only the positives are looked up in that snapshot's exact buckets.
A digest match only identifies a candidate; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    expr,
    length,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from newsloom.batches import windows
from newsloom.folders import materialize
from newsloom.llm.corpus import (
    identity,
    joined,
    select_kept_documents,
    coalesce_to_empty,
    materialize_with_broadcast_hint,
    stored,
)
from newsloom.llm.fuse_filter import FuseFilter
from newsloom.relational import salted_lookup_join, union_all

DIGEST_BITS = 60
KEYS_PER_BUCKET = 500_000
MIN_BUCKETS = 16


def content() -> Column:
    """Return the bytes used for comparison: the text with ASCII whitespace removed."""
    return regexp_replace(coalesce_to_empty(), r"[\x20\x09-\x0D]+", "").cast("binary")


@dataclass(frozen=True)
class Batch:
    """A batch of documents, grouped by identical content.

    ``members`` has one row per row of ``docs``, with its ``identity``, ``n_chars``, ``text_sha256``, ``digest``
    and ``head``, the identity of the canonical document for its content.
    """

    docs: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, digest_bits: int = DIGEST_BITS) -> "Batch":
        """Group new documents by content. Only documents that share a digest are read a second time."""
        docs = docs.select("doc_id", "text")
        hashed = docs.select(
            identity(), length(coalesce_to_empty()), sha2(content(), 256)
        )
        digest = shiftright(
            conv(substring("text_sha256", 1, 15), 16, 10).cast("long"),
            DIGEST_BITS - digest_bits,
        )
        hashed = materialize(
            hashed.toDF("identity", "n_chars", "text_sha256").withColumn(
                "digest", digest
            )
        )
        digest_counts = hashed.groupBy("digest").agg(
            count("*").alias("holders"), F.min("identity").alias("identity")
        )
        candidates = hashed.select("identity").join(
            digest_counts.filter("holders = 1"), "identity", "left_anti"
        )
        canonical_ids = _find_canonical_by_content(_select_contents(docs, candidates))
        members = hashed.join(canonical_ids, "identity", "left").withColumn(
            "head", coalesce("head", "identity")
        )
        return cls(docs, materialize(members))

    def heads(self) -> DataFrame:
        return (
            self.members.filter("identity = head").select("digest", "head").distinct()
        )


def _select_contents(docs: DataFrame, identities: DataFrame) -> DataFrame:
    return joined(docs, identities, "left_semi").select(
        identity().alias("identity"), content().alias("content")
    )


def _find_canonical_by_content(contents: DataFrame) -> DataFrame:
    """Map each document to its canonical ``head``. Content is deduplicated map-side to avoid shuffling every copy."""

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches, KEYS_PER_BUCKET):
            content_ids = batch["content"].dictionary_encode().indices.to_numpy()
            first_indices = np.unique(content_ids, return_index=True)[1][content_ids]
            unique_content = pc.if_else(
                first_indices == np.arange(len(batch)), batch["content"], None
            )
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "content": unique_content,
                    "local": batch[0].take(first_indices),
                }
            )

    schema = contents.withColumn("local", col("identity")).schema.toNullable()
    locally_deduped = stored(contents.mapInArrow(deduplicate_locally, schema))
    canonical_id = F.min("local").over(Window.partitionBy("content")).alias("head")
    canonical_ids = (
        locally_deduped.filter("content IS NOT NULL")
        .select("local", canonical_id)
        .dropDuplicates(["local"])
    )
    return (
        locally_deduped.join(canonical_ids, "local")
        .select("identity", "head")
        .dropDuplicates(["identity"])
    )


@dataclass(frozen=True)
class Snapshot:
    """An immutable, indexed part of the corpus.

    ``entries`` has the ``digest`` and canonical document (``holder``) of each distinct content, partitioned into
    ``buckets`` by digest. ``filters`` has one binary fuse filter per bucket. Neither contains text or is ever
    collected to the driver.
    """

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def seal(cls, batch: Batch) -> "Snapshot":
        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(bucket["digest"].to_numpy())
            return pa.Table.from_pylist(
                [{"bucket": bucket["bucket"][0].as_py(), **asdict(fuse_filter)}]
            )

        entries = materialize(batch.heads().toDF("digest", "holder"))
        num_buckets = max(MIN_BUCKETS, ceil(entries.count() / KEYS_PER_BUCKET))
        entries = entries.withColumn("bucket", pmod("digest", num_buckets))
        digests_by_bucket = entries.select("bucket", "digest").groupBy("bucket")
        filters = digests_by_bucket.applyInArrow(
            build_filter, "bucket long, seed long, segment_length long, cells binary"
        )
        return cls(batch.docs, entries, materialize(filters), num_buckets)

    def save(self, path: str) -> None:
        """Write the entries and filters to a new directory as Parquet. The documents are not copied."""
        self.entries.repartition("bucket").sortWithinPartitions(
            "bucket", "digest"
        ).write.parquet(f"{path}/entries")
        self.filters.withColumn("buckets", lit(self.buckets)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Load a saved snapshot of the given documents."""
        entries, filters = (
            docs.sparkSession.read.parquet(f"{path}/{name}")
            for name in ("entries", "filters")
        )
        num_buckets = filters.agg(F.max("buckets")).first()[0] or MIN_BUCKETS
        return cls(
            docs.select("doc_id", "text"), entries, filters.drop("buckets"), num_buckets
        )

    def screen(self, batch: Batch) -> DataFrame:
        """Return the ``digest`` and ``head`` of each content in the batch that may be in this snapshot.

        If the batch is larger than the snapshot, each filter is probed in several slices to bound the group size.
        """

        def probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
            digests = digests.drop_columns("slice")
            if not len(filters):
                return digests[:0]
            fuse_filter = FuseFilter(**filters.drop_columns("slice").to_pylist()[0])
            return digests.filter(fuse_filter.may_contain(digests["digest"].to_numpy()))

        digests = batch.heads()
        num_slices = self.buckets * max(
            1, ceil(batch.members.count() / (self.buckets * KEYS_PER_BUCKET))
        )
        filters = self.filters.withColumn(
            "slice",
            expr(f"explode(sequence(bucket, {num_slices - 1}, {self.buckets}))"),
        )
        digests_by_slice = digests.withColumn(
            "slice", pmod("digest", num_slices)
        ).groupBy("slice")
        return digests_by_slice.cogroup(
            filters.drop("bucket").groupBy("slice")
        ).applyInArrow(probe_filter, digests.schema)

    def matches(self, batch: Batch) -> DataFrame:
        """Pair each ``head`` in the batch with the snapshot document (``holder``) that has the same content, if any."""
        positives = materialize_with_broadcast_hint(
            self.screen(batch).withColumn("bucket", pmod("digest", self.buckets))
        )
        pairs = materialize(
            self.entries.join(positives, ["bucket", "digest"]).select("head", "holder")
        )
        incoming = _select_contents(
            batch.docs, pairs.selectExpr("head AS identity")
        ).toDF("head", "new")
        existing = _select_contents(
            self.docs, pairs.selectExpr("holder AS identity")
        ).toDF("holder", "old")
        content_pairs = pairs.join(incoming.dropDuplicates(["head"]), "head").join(
            existing.dropDuplicates(["holder"]), "holder"
        )
        return content_pairs.filter("new = old").select("head", "holder")


def filter_new_documents(batch: Batch, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of one document per distinct content that is not in any snapshot."""
    unmatched = batch.heads()
    for snapshot in snapshots:
        unmatched = unmatched.join(snapshot.matches(batch), "head", "left_anti")
    unmatched = unmatched.select(col("head").alias("identity"), lit(True).alias("kept"))
    return select_kept_documents(
        batch.docs,
        batch.members.join(unmatched, "identity", "left").fillna({"kept": False}),
    )


def find_duplicate_groups(
    docs: DataFrame, num_batches: int = 2, digest_bits: int = DIGEST_BITS
) -> DataFrame:
    """Group exact duplicates across a corpus, processing it in ``num_batches`` batches by ascending id.

    Each batch is checked against the snapshots of earlier batches. The result does not depend on
    ``num_batches`` or ``digest_bits``. Each group keeps the text with the most code points, breaking ties
    by smallest id. Null, empty and blank texts are duplicates of each other.

    Returns one row per input row: ``identity``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the compared bytes). Identical rows all count towards the group size, but at most one is kept.
    """
    batches = [
        Batch.of(batch_docs, digest_bits)
        for batch_docs in _split_by_id_range(docs, num_batches)
    ]
    snapshots = [Snapshot.seal(batch) for batch in batches[:-1]]
    members = union_all(batch.members for batch in batches)
    sort_key = struct((-col("n_chars")).alias("brevity"), "identity")
    groups = members.groupBy("head").agg(
        F.min(sort_key).alias("best"), count("*").alias("size")
    )

    matches = [
        snapshot.matches(batch)
        for index, batch in enumerate(batches)
        for snapshot in snapshots[:index]
    ]
    group_links = union_all([groups.selectExpr("head", "head AS holder"), *matches])
    groups = groups.join(
        group_links.groupBy("head").agg(F.min("holder").alias("earliest")), "head"
    )
    group_window = Window.partitionBy("earliest")
    groups = groups.select(
        "head",
        F.min("best").over(group_window)["identity"],
        F.sum("size").over(group_window),
    )

    joined_df = salted_lookup_join(
        members, groups.toDF("head", "keeper", "group_size"), ["head"], "identity"
    )
    is_kept = "identity = keeper AND row_number() OVER (PARTITION BY identity ORDER BY n_chars) = 1 AS kept"
    return joined_df.selectExpr(
        "identity",
        "identity.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        is_kept,
        "text_sha256",
    )


def _split_by_id_range(docs: DataFrame, num_splits: int) -> Iterator[DataFrame]:
    """Split the rows into id ranges of roughly equal size, so scans can prune by row-group statistics."""
    quantiles = [index / num_splits for index in range(1, num_splits)]
    boundaries = (
        docs.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or ())):
        yield docs.filter(col("doc_id") <= boundary)
        docs = docs.filter((col("doc_id") > boundary) | col("doc_id").isNull())
    yield docs


def drop_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Keep one row per group from `find_duplicate_groups`, preserving all input columns."""
    return select_kept_documents(docs, find_duplicate_groups(docs, num_batches))
