"""Validate writes from external systems and upsert them into the published table.

Each batch is staged in ``checked_writes`` with its validation results before it is applied, so a restart can
complete an interrupted run. Only each write's keys and validation result are retained permanently, in
``write_ledger``, which is used to deduplicate redelivered writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from newsloom.actions import Size, run_concurrently
from newsloom.functions.vectors import norm
from newsloom.operators import lifecycle, writes
from newsloom.plans.site import withdraw_removals
from newsloom.relational import with_upsert_action
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store


def apply_writes(store: Store, incoming_writes: DataFrame, settings: Settings) -> None:
    """Validate new writes, upsert the valid ones and append the rest to ``refused_writes``."""
    _apply_last_batch(store)
    ledger = store.read("write_ledger")
    published = store.read("published_news")
    size = writes.measure_key_size(incoming_writes)
    new_writes = writes.filter_new_writes(incoming_writes, ledger, size)
    if store.has("write_ledger") and new_writes.isEmpty():
        return
    validated = writes.with_violations(
        new_writes, published, ledger, settings.dimensions, size
    )
    store.replace(
        "checked_writes",
        writes.build_ledger_entries(validated, incoming_writes, published, size),
    )
    _apply_last_batch(store, size)


def _apply_last_batch(store: Store, size: Size | None = None) -> None:
    last_commit = store.last_write("checked_writes", "replace")
    if last_commit is None or store.noted(label := f"checked-{last_commit.number}"):
        return
    entries = store.rows_of("checked_writes", [last_commit])
    ledger = store.read("write_ledger")

    def merge_entries() -> None:
        # After a restart the ledger may already contain these entries; duplicates don't affect an article's history.
        history = ledger.union(entries.select(ledger.columns))
        merged = writes.merge_ledger_entries(
            entries,
            history,
            store.read("published_news"),
            size or writes.measure_key_size(entries),
        )
        withdraw_removals(
            store, lifecycle.live(store.upsert("published_news", merged, label))
        )

    run_concurrently(
        store.spark,
        merge_entries,
        lambda: store.append("write_ledger", entries, label),
        lambda: store.append(
            "refused_writes", entries.filter("size(violations) > 0"), label
        ),
    )
    store.note(label)


def constraint_violations(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per constraint that a pending write violates: type, not-null, status or uniqueness."""
    store = Store(spark, tables_dir, settings)
    incoming_writes = store.read("published_writes")
    ledger = store.read("write_ledger")
    size = writes.measure_key_size(incoming_writes)
    pending = writes.filter_new_writes(incoming_writes, ledger, size)
    validated = writes.with_violations(
        pending, store.read("published_news"), ledger, settings.dimensions, size
    )
    return validated.select(
        "write_id", explode("violations").alias("violation"), "news_id"
    )


def published_upsert(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply pending writes and return the published table with each row's upsert action and embedding norm."""
    store = Store(spark, tables_dir, settings)
    before = store.read("published_news")
    prior_commit_count = len(store.commits("published_news"))
    apply_writes(store, store.read("published_writes"), settings)
    upserted = store.rows_of(
        "published_news", store.commits("published_news")[prior_commit_count:]
    )
    after = store.read("published_news").withColumn("embedding", norm("embedding"))
    report = with_upsert_action(
        after, before, upserted.select("news_id").distinct(), "news_id"
    )
    return report.select("news_id", "action", *before.columns[1:]).withColumnRenamed(
        "embedding", "embedding_norm"
    )
