"""Shared helpers for loading plan inputs that span multiple tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from newsloom.actions import run_concurrently
from newsloom.folders import materialize
from newsloom.operators import duplicates, selection
from newsloom.operators.duplicates import Batch
from newsloom.operators.stand_ins import STUB_MODEL_NAMES, StandIn
from newsloom.settings import THRESHOLD_FIELDS, DefaultThreshold, Settings
from newsloom.sources.store import Store

logger = logging.getLogger(__name__)


def calls_to_replies(calls: DataFrame) -> DataFrame:
    """Project successful ``model_calls`` rows onto the ``model_replies`` schema, plus each verdict's ``judged_id``."""
    successful_calls = calls.filter("error IS NULL")
    return successful_calls.selectExpr(
        "call_id AS reply_id",
        "news_id",
        "task",
        "replied_at",
        "reply_text",
        "judged_id",
    )


def union_eligible_replies(
    ingested_replies: DataFrame, calls: DataFrame | None, settings: Settings
) -> DataFrame:
    """Union ingested replies with saved replies from real models. Accepts batch or streaming DataFrames.

    Replies from the stub model named in ``settings.stand_in`` are also included, with their timestamp set to
    the Unix epoch so that any real reply takes precedence.
    """
    ingested_replies = ingested_replies.withColumn(
        "judged_id", lit(None).cast("string")
    )
    if calls is None:
        return ingested_replies
    is_configured_stub = col("model").eqNullSafe(settings.stand_in)
    replied_at = when(is_configured_stub, timestamp_seconds(lit(0))).otherwise(
        col("replied_at")
    )
    eligible_calls = calls.filter(
        is_configured_stub | ~col("model").isin(*STUB_MODEL_NAMES)
    )
    saved_replies = calls_to_replies(
        eligible_calls.withColumn("replied_at", replied_at)
    )
    return ingested_replies.select(saved_replies.columns).union(saved_replies)


def read_all_replies(store: Store, settings: Settings) -> DataFrame:
    calls = store.read("model_calls") if store.has("model_calls") else None
    return union_eligible_replies(store.read("model_replies"), calls, settings)


def with_trusted_model(model: object, settings: Settings) -> Settings:
    """Return settings that allow a job to use replies from ``model``, even if it is a stub."""
    return (
        replace(settings, stand_in=model.name)
        if isinstance(model, StandIn)
        else settings
    )


def read_approved_batch(store: Store, settings: Settings) -> Batch:
    return Batch.of(
        selection.approved(store.read("raw_news")),
        store.read(settings.embeddings_table),
    )


def match_approved_articles(
    store: Store, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the approved articles and each one's best match among recently published articles, if any.

    Matches are materialized here so that vectors are sent to Python in small batches in any Spark session.
    """
    batch, recent_targets = run_concurrently(
        store.spark,
        lambda: read_approved_batch(store, settings),
        lambda: duplicates.build_recent_targets(store.read("published_news"), settings),
    )
    return batch.articles, materialize(
        duplicates.find_recent_matches(batch, recent_targets, settings)
    )


def open_store_with_thresholds(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> tuple[Store, Settings]:
    """Open the store and return it along with settings that use its active duplicate thresholds.

    Logs a warning if the thresholds have not been calibrated for the latest vector migration.
    """
    store = Store(spark, tables_dir, settings)
    thresholds = get_active_thresholds(store)
    migration = store.last_write("migrated_vectors", "upsert")
    if migration and not (
        thresholds
        and thresholds.calibrated
        and thresholds.migration == migration.number
    ):
        logger.warning(
            "The duplicate thresholds aren't calibrated for the migrated vectors; run adopt_thresholds"
        )
    return store, with_adopted_thresholds(settings, thresholds)


def get_active_thresholds(store: Store) -> Row | None:
    """Return the most recently appended ``duplicate_thresholds`` row, or None if there is none."""
    last_append = store.last_write("duplicate_thresholds", "append")
    return (
        last_append
        and store.rows_of("duplicate_thresholds", [last_append]).collect()[0]
    )


def with_adopted_thresholds(settings: Settings, thresholds: Row | None) -> Settings:
    """Return settings with default thresholds replaced by the adopted values.

    Explicitly set thresholds take precedence. If only one of ``sim_low`` and ``sim_high`` is set explicitly,
    the other is clamped so that ``sim_low <= sim_high``.
    """
    if thresholds is None:
        return settings
    overrides = {
        name: thresholds[name]
        for name in THRESHOLD_FIELDS
        if isinstance(getattr(settings, name), DefaultThreshold)
    }
    if "sim_high" in overrides and "sim_low" not in overrides:
        overrides["sim_high"] = max(thresholds.sim_high, settings.sim_low)
    if "sim_low" in overrides and "sim_high" not in overrides:
        overrides["sim_low"] = min(thresholds.sim_low, settings.sim_high)
    return replace(settings, **overrides)
