"""Streaming jobs that monitor pipeline health. They accept arbitrarily late data, so they set no watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_micros

from newsloom.functions.times import local_date, period_index, add_duration
from newsloom.operators.sitemap import COMMITTED_RUN_EXPR
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store
from newsloom.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    run_aggregation,
    run_stream,
)

OUTAGE_GAP = timedelta(minutes=90)


def sitemap_runs_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain run, commit and error counts and the latest commit per day and run type in ``sitemap_health``."""
    store = Store(spark, tables_dir, settings)
    runs_df = store.read_stream("sitemap_log", pace.files_per_batch)
    metrics_df = runs_df.groupBy(
        local_date("ran_at").alias("run_date"), "run_type"
    ).agg(
        expr("count(*) AS runs"),
        expr("count_if(committed) AS commits"),
        expr("count(error_message) AS errors"),
        expr("max(abs(bigint(divergence_count))) AS max_divergence"),
        expr(f"max({COMMITTED_RUN_EXPR}).url_count AS last_url_count"),
        expr(f"max({COMMITTED_RUN_EXPR}).xml_hash AS last_xml_hash"),
    )

    def upsert_metrics(batch_df: DataFrame, label: str) -> None:
        store.upsert("sitemap_health", batch_df, label)
        store.compact("sitemap_health")

    run_aggregation(metrics_df, store, "health", pace, upsert_metrics)
    return store.read("sitemap_health")


def feed_outages_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize each source's failed polls into ``feed_outages``. A late poll may merge two outages.

    Processed polls are stored in ``failed_polls``, so redelivered polls are deduplicated however late they arrive.
    """
    store = Store(spark, tables_dir, settings)

    def update_outages(batch_df: DataFrame, label: str) -> None:
        new_failures_df = store.insert_new("failed_polls", batch_df.distinct(), label)
        store.replace(
            "feed_outages",
            merge_outages(store.read("feed_outages"), new_failures_df),
            label,
        )

    polls_df = store.read_stream("feed_payloads", pace.files_per_batch).drop(
        "rss_url", "feed_xml"
    )
    run_stream(
        polls_df.filter("NOT http_status <=> 200"),
        store,
        "outages",
        pace,
        update_outages,
    )
    return store.read("feed_outages")


def merge_outages(
    outages_df: DataFrame, failures_df: DataFrame, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Merge failed polls into the existing outages, grouping consecutive failures at most ``gap`` apart.

    Failures in the same time bucket of length ``gap`` always belong to the same outage. They are pre-aggregated
    per bucket, so even a source that fails continuously leaves only a few rows per day to sessionize.
    """
    buckets_df = failures_df.groupBy(
        "source_name", period_index(unix_micros("fetched_at"), gap)
    ).agg(
        expr("min(fetched_at) AS started_at"),
        expr("max(fetched_at) AS ended_at"),
        expr("count(*) AS failed_polls"),
        expr("count_if(http_status IS NULL) AS timeouts"),
    )
    source_window = Window.partitionBy("source_name").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outages_df.unionByName(buckets_df.select(outages_df.columns))
        .withColumn("starts_anew", col("started_at") > add_duration(previous_end, gap))
        .withColumn("outage", count_if("starts_anew").over(source_window))
        .groupBy("source_name", "outage")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(failed_polls) AS failed_polls"),
            expr("sum(timeouts) AS timeouts"),
        )
        .drop("outage")
    )
