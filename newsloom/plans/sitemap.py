"""Jobs that sync the sitemap with published articles, and reports that monitor the sync."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from newsloom.actions import (
    Size,
    materialize_with_size,
    run_with_metrics,
    run_concurrently,
)
from newsloom.folders import materialize
from newsloom.operators import sitemap, sitemap_xml
from newsloom.operators.sitemap_xml import (
    CLOSING,
    MAIN_FILE,
    MAX_ENTRIES,
    OPENING,
    PART_NAME,
    ROBOTS_FILE,
    Sitemap,
)
from newsloom.plans.site import list_removals, withdraw_removals
from newsloom.relational import single_row
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources import site
from newsloom.sources.store import Store

EMPTY_SITEMAP = OPENING + CLOSING


class Registration(NamedTuple):
    """Staged URL rows for live articles, with an upper bound on the number rejected due to URL conflicts."""

    rows: DataFrame
    refusals: int

    @classmethod
    def of(
        cls,
        store: Store,
        articles: DataFrame,
        settings: Settings,
        size: Size | None = None,
    ) -> "Registration":
        rows = sitemap.register_urls(
            store.read("sitemap_urls"), articles, settings, size
        )
        rows, metrics = run_with_metrics(
            rows, materialize, refusals="count(if(action = 'refused', 1, NULL))"
        )
        return cls(rows, metrics.refusals)

    def write(self, store: Store) -> None:
        if self.refusals:
            rejected_urls = self.rows.filter("action = 'refused'").selectExpr(
                "*", "'url_taken' AS reason"
            )
            store.insert_new("refused_addresses", rejected_urls)
        store.upsert(
            "sitemap_urls", self.rows.filter("action != 'refused' AND NOT is_current")
        )


def sitemap_sync_on_publish(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Register URLs for all live articles, regenerate the sitemap if it changed, log the run and return all URLs.

    URLs that already belong to another article are written to ``refused_addresses``. The log is written last,
    so a retry after a failure still detects the sitemap change and completes the sync.
    """
    store = Store(spark, tables_dir, settings)
    registration = Registration.of(store, store.read("published_news"), settings)
    registration.write(store)
    urls = store.read("sitemap_urls")
    xml_changed, record = _regenerate_site_files(store, urls, settings)
    if xml_changed:
        store.upsert(
            "sitemap_urls",
            sitemap.stamp_indexable(urls, "sitemap_included_at", settings.as_of),
        )
    _append_log(store, "sync_on_publish", settings, record)
    synced_urls = store.read("sitemap_urls").select(
        "news_id",
        "url",
        "status",
        "is_indexable",
        "published_at",
        "expires_at",
        "lastmod",
        "sitemap_included_at",
    )
    return synced_urls.join(
        registration.rows.select("news_id", "action"), "news_id", "left"
    ).fillna({"action": "kept"})


def sitemap_reconcile_expired(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Expire URLs that are past their expiry time or whose article has expired, and return all URLs.

    The sitemap is regenerated only if any URLs expired. ``sitemap_urls`` is written last, so a retry after
    a failure finds the same expired URLs and completes the reconciliation.
    """
    store = Store(spark, tables_dir, settings)
    urls = store.read("sitemap_urls")
    expired_urls, size = materialize_with_size(
        sitemap.close_expired_urls(urls, store.read("published_news"), settings.as_of),
        "news_id",
    )
    if size.rows:
        remaining_urls = urls.join(expired_urls, "news_id", "left_anti")
        _, record = _regenerate_site_files(store, remaining_urls, settings)
        last_upsert = store.last_write("sitemap_urls", "upsert")
        _append_log(
            store,
            "reconcile_expired",
            settings,
            record,
            f"after-{last_upsert.number if last_upsert else 0}-{record['xml_hash']}",
        )
        included_urls = sitemap.stamp_indexable(
            remaining_urls, "sitemap_included_at", settings.as_of
        )
        store.upsert(
            "sitemap_urls", included_urls.unionByName(expired_urls.drop("reason"))
        )
    return (
        store.read("sitemap_urls")
        .join(expired_urls.select("news_id", "reason"), "news_id", "left")
        .withColumn("in_sitemap", sitemap.is_indexable(settings.as_of))
        .select(
            "news_id",
            "url",
            "status",
            "is_indexable",
            "reason",
            "in_sitemap",
            "sitemap_included_at",
        )
    )


def sitemap_submit(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    submit: Callable[[str], object] | None = None,
) -> DataFrame:
    """Mark the last committed sitemap as submitted, unless it already is, and return each URL's timestamps.

    If provided, ``submit`` is called first with the sitemap URL to notify the search engine.
    If it raises, nothing is recorded.
    """
    store = Store(spark, tables_dir, settings)
    state = sitemap.summarize_log(store.read("sitemap_log")).collect()[0]
    if state.needs_submit:
        if submit:
            submit(f"{settings.base_url}/{MAIN_FILE}")
        urls = store.read("sitemap_urls")
        store.upsert(
            "sitemap_urls",
            sitemap.stamp_indexable(
                urls, "search_console_submitted_at", settings.as_of
            ),
        )
        record = {
            "id": state.next_id,
            "xml_hash": state.last_xml_hash,
            "gsc_submitted_at": settings.as_of,
        }
        _append_log(store, "gsc_submit", settings, record)
    return store.read("sitemap_urls").select(
        "news_id",
        lit(state.last_xml_hash).cast("string").alias("xml_hash"),
        lit(state.needs_submit).alias("needs_submit"),
        "search_console_submitted_at",
        "updated_at",
    )


def sitemap_files(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_entries: int = MAX_ENTRIES,
) -> DataFrame:
    """Update the sitemap files and robots.txt regardless of the log, and return the entries read back from them.

    ``sitemap_manifest`` stores a fingerprint per file, so only files whose entries changed are rendered.
    """
    store = Store(spark, tables_dir, settings)
    urls = sitemap.filter_indexable(store.read("sitemap_urls"), settings.as_of)
    current = Sitemap.of(urls, settings.base_url, max_entries)
    _write_sitemap(store, current, settings)
    site.write_texts([(ROBOTS_FILE, current.robots())], store.site_dir)
    return sitemap_xml.written_entries(
        spark.read.text(f"{store.site_dir}/{current.file_name('*')}", wholetext=True)
    )


def indexable_urls(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the URLs that belong in the sitemap: published, indexable and not past their expiry time."""
    urls = sitemap.filter_indexable(
        Store(spark, tables_dir, settings).read("sitemap_urls"), settings.as_of
    )
    return urls.select("news_id", "url", "lastmod", "expires_at")


def sitemap_changes(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the current sitemap entries with those last written, by category and day."""
    return sitemap_xml.daily_file_changes(
        Store(spark, tables_dir, settings).read("sitemap_urls"), settings.as_of
    )


def sitemap_status(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a one-row summary of the last generation, commit and submission, with live and indexable counts."""
    store = Store(spark, tables_dir, settings)
    status = _get_status(store, store.read("sitemap_urls"), settings)
    return status.drop("submitted_xml_hash", "needs_submit", "next_id")


def submission_due(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last committed sitemap's URL count and hashes, and whether it still needs to be submitted."""
    return sitemap.summarize_log(
        Store(spark, tables_dir, settings).read("sitemap_log")
    ).select(
        "last_url_count",
        "last_xml_hash",
        "last_robots_hash",
        "submitted_xml_hash",
        "needs_submit",
    )


def sitemap_divergence(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile live articles against indexable URLs and return each mismatch with its cause."""
    store = Store(spark, tables_dir, settings)
    return sitemap.divergence(
        store.read("sitemap_urls"), store.read("published_news"), settings.as_of
    )


def sitemap_log_audit(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each logged sitemap run with the preceding commit to detect redundant and missed commits."""
    return sitemap.audit_log(Store(spark, tables_dir, settings).read("sitemap_log"))


def _get_status(store: Store, urls: DataFrame, settings: Settings) -> DataFrame:
    return sitemap.status(
        store.read("sitemap_log"), urls, store.read("published_news"), settings.as_of
    )


def _regenerate_site_files(
    store: Store, urls: DataFrame, settings: Settings
) -> tuple[bool, dict]:
    """Write the sitemap and robots.txt, skipping either one if it is unchanged since the last commit.

    Returns whether the sitemap changed, and the log record for this run.
    """
    status, current = run_concurrently(
        store.spark,
        lambda: _get_status(store, urls, settings).collect()[0],
        lambda: Sitemap.of(
            sitemap.filter_indexable(urls, settings.as_of), settings.base_url
        ),
    )
    robots_txt = current.robots()
    robots_hash = sitemap_xml.text_fingerprint(robots_txt)
    if xml_changed := current.fingerprint != status.last_xml_hash:
        _write_sitemap(store, current, settings)
    if robots_changed := robots_hash != status.last_robots_hash:
        site.write_texts([(ROBOTS_FILE, robots_txt)], store.site_dir)
    return xml_changed, {
        "id": status.next_id,
        "url_count": current.url_count,
        "xml_hash": current.fingerprint,
        "robots_hash": robots_hash,
        "committed": xml_changed or robots_changed,
        "divergence_count": status.divergence,
    }


def _write_sitemap(store: Store, current: Sitemap, settings: Settings) -> None:
    """Write the sitemap files that are missing or differ from the previous manifest.

    Obsolete files are overwritten with an empty sitemap and listed for removal. The new manifest is written
    first and flags the files about to change, so an interrupted run leaves only those in an unknown state.
    """
    file_sizes = site.file_sizes(store.site_dir)
    target_files = current.manifest()
    previous_manifest = (
        store.read("sitemap_manifest").collect()
        if store.has("sitemap_manifest")
        else []
    )
    existing_files = _list_existing_files(store, previous_manifest, file_sizes)
    stale = {
        name
        for name in target_files
        if existing_files.get(name) != target_files[name] or name not in file_sizes
    }
    obsolete = existing_files.keys() - target_files.keys()
    if not (stale or obsolete):
        return
    manifest_rows = [
        (name, target_files.get(name), name in stale or name in obsolete)
        for name in sorted({*target_files, *obsolete})
    ]
    if manifest_rows != sorted(map(tuple, previous_manifest)):
        table = pa.table(
            list(map(list, zip(*manifest_rows))),
            ["file_path", "fingerprint", "in_flux"],
        )
        store.replace(
            "sitemap_manifest", store.spark.createDataFrame(table).coalesce(1)
        )

    manifest = store.read("sitemap_manifest")
    withdraw_removals(store, manifest.filter("fingerprint IS NOT NULL"))
    site.write_files(current.entry_files(stale), store.site_dir)
    site.write_texts(
        (index for index in current.indexes() if index[0] in stale), store.site_dir
    )
    if obsolete:
        files_to_remove = manifest.filter("fingerprint IS NULL")
        site.write_files(
            files_to_remove.withColumn("content", lit(EMPTY_SITEMAP)), store.site_dir
        )
        list_removals(
            store, files_to_remove.withColumn("expired_at", lit(settings.as_of))
        )
    if not store.noted(_manifest_marker(store)):
        store.note(_manifest_marker(store))


def _list_existing_files(
    store: Store, manifest: list[Row], file_sizes: dict[str, int]
) -> dict[str, str | None]:
    """Map each sitemap file from previous runs to its fingerprint, or to None if its state is unknown."""
    if not manifest:
        return {
            name: None
            for name, size in file_sizes.items()
            if PART_NAME.fullmatch(name) and size != len(EMPTY_SITEMAP)
        }
    if store.noted(_manifest_marker(store)):
        return {name: fingerprint for name, fingerprint, _ in manifest if fingerprint}
    return {
        name: None if is_pending else fingerprint
        for name, fingerprint, is_pending in manifest
    }


def _manifest_marker(store: Store) -> str:
    """Return the name of the completion marker that records that the latest manifest was fully applied."""
    return f"manifest-{store.last_write('sitemap_manifest', 'replace').number}"


def _append_log(
    store: Store, run_type: str, settings: Settings, record: dict, label: str = ""
) -> None:
    store.append(
        "sitemap_log",
        single_row(store.spark, run_type=run_type, ran_at=settings.as_of, **record),
        label,
    )
