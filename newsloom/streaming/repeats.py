"""Streaming duplicate detection for articles as their embeddings arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_micros

from newsloom.folders import materialize
from newsloom.functions.times import MICROSECOND
from newsloom.functions.vectors import packed, unpacked
from newsloom.operators import duplicates
from newsloom.plans.inputs import open_store_with_thresholds
from newsloom.relational import first_per_key, exclude_existing_keys
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.similarity.joins import best_matches
from newsloom.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

EVICTION_INTERVAL = timedelta(days=1)


def dedup_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Find each newly embedded article's best match in the lookback window and return all duplicate verdicts.

    Vectors must arrive in ``embedded_at`` order, whether they come from landed files or a job. A re-embedded
    article keeps its first verdict. Each new vector must be compared with the whole window, which keyed state
    cannot support, so the window is persisted in the ``recent_vectors`` table and joined with each micro-batch.
    """
    store, settings = open_store_with_thresholds(spark, tables_dir, settings)
    window_micros = settings.window // MICROSECOND
    rule = duplicates.build_match_rule(
        settings, min_sim=settings.sim_low, window=settings.window, earlier_only=True
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = batch_df.withColumn(
            "vector", packed("embedding", settings.dimensions)
        ).drop("embedding")
        batch_df = first_per_key(batch_df, ["news_id"], [desc("commit_no")])
        if (
            replayed_df := store.written("duplicate_verdicts", batch_label)
        ) is not None:
            batch_df = batch_df.join(replayed_df, "news_id", "left_semi")
        elif store.has("duplicate_verdicts"):
            batch_df = exclude_existing_keys(
                batch_df, store.read("duplicate_verdicts"), ["news_id"]
            )
        batch_df = materialize(batch_df)
        new_df = batch_df.selectExpr(
            "news_id AS id", "vector", "unix_micros(embedded_at) AS at"
        ).dropna(subset="vector")
        stored_df = store.read("recent_vectors")
        candidates_df = stored_df.withColumn(
            "vector", packed("vector", settings.dimensions)
        ).unionByName(new_df)
        matches_df = duplicates.with_zone(
            best_matches(new_df, candidates_df, rule), settings
        )
        store.append(
            "duplicate_verdicts",
            duplicates.with_matches(batch_df.select("news_id"), matches_df),
            batch_label,
        )

        timestamps_df = stored_df.select("at").union(
            batch_df.select(unix_micros("embedded_at"))
        )
        min_ts, max_ts = timestamps_df.agg(F.min("at"), F.max("at")).collect()[0]
        unpacked_df = new_df.withColumn(
            "vector", unpacked("vector", settings.dimensions)
        )
        if (
            max_ts is not None
            and max_ts - min_ts > window_micros + EVICTION_INTERVAL // MICROSECOND
        ):
            store.replace(
                "recent_vectors",
                stored_df.unionByName(unpacked_df).filter(
                    col("at") >= max_ts - window_micros
                ),
                batch_label,
            )
        else:
            store.append("recent_vectors", unpacked_df, batch_label)
        store.compact("duplicate_verdicts")

    run_stream(
        store.read_stream(settings.embeddings_table, pace.files_per_batch),
        store,
        "repeats",
        pace,
        process_batch,
    )
    return store.read("duplicate_verdicts")
