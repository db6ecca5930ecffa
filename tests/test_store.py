"""Tests for the Parquet-backed table store and its underlying relational helpers."""

import random

import pytest
from pyspark.sql.functions import desc, expr, lit

from newsloom import relational
from newsloom.actions import BROADCAST_BYTES, Size
from newsloom.sources.store import Store
from tests.support import NOW, Desk, article, embedded, feed, collect_by_key, rows_of


def make_feeds_df(spark, **urls):
    return spark.createDataFrame(
        list(urls.items()), "source_name string, rss_url string"
    )


def get_urls_by_source(table):
    return collect_by_key(table, "source_name", "rss_url")


def test_writes_apply_in_order_without_affecting_earlier_snapshots(spark, desk):
    store = desk.land(
        source_registry=[feed("A") | {"rss_url": "a0"}, feed("B") | {"rss_url": "b0"}]
    ).store
    snapshot_df = store.read("source_registry")
    store.upsert("source_registry", make_feeds_df(spark, A="a1", C="c1"))
    store.insert_new("source_registry", make_feeds_df(spark, B="ignored", D="d1"))
    store.upsert("source_registry", make_feeds_df(spark, A="a2", D="d2"))
    assert get_urls_by_source(store.read("source_registry")) == {
        "A": "a2",
        "B": "b0",
        "C": "c1",
        "D": "d2",
    }
    assert get_urls_by_source(snapshot_df) == {"A": "a0", "B": "b0"}
    assert not rows_of(store.read("source_registry").filter("rss_url = 'a1'"))


def test_labeled_write_is_idempotent(spark, desk):
    desk.store.append("source_registry", make_feeds_df(spark, A="first"), "batch-1")
    retry_df = desk.store.append(
        "source_registry", make_feeds_df(spark, A="second"), "batch-1"
    )
    assert (
        get_urls_by_source(retry_df)
        == get_urls_by_source(desk.table("source_registry"))
        == {"A": "first"}
    )


def test_uncommitted_write_is_not_visible(spark, desk):
    uncommitted_path = f"{desk.settings.state_dir}/source_registry/00000001-upsert-step"
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_feeds_df(spark, A="partial").write.options(**no_success_marker).parquet(
        uncommitted_path
    )
    assert desk.table("source_registry") == []
    desk.store.upsert("source_registry", make_feeds_df(spark, A="whole"), "step")
    assert get_urls_by_source(desk.table("source_registry")) == {"A": "whole"}


def test_omitted_columns_get_defaults_unless_required(spark, desk):
    assert (
        rows_of(desk.store.append("source_registry", make_feeds_df(spark, A="a")))[0][
            "rss_active"
        ]
        is True
    )
    with pytest.raises(ValueError, match="rss_url"):
        desk.store.append(
            "source_registry", make_feeds_df(spark, B="b").drop("rss_url")
        )


def test_legacy_schema_without_score_column_reads_with_defaults(spark, desk):
    legacy_df = spark.createDataFrame(
        [("a", "rejected")], "news_id string, status string"
    )
    legacy_df.write.parquet(f"{desk.tables_dir}/raw_news.parquet", mode="append")
    assert collect_by_key(
        desk.table("raw_news"), "news_id", "relevance_score", "qa_flags"
    ) == {"a": (0, "")}


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "typo"))


def test_rows_landed_after_compaction_are_visible(spark, tmp_path):
    desk = Desk(spark, tmp_path / "a folder with spaces")
    store = desk.land(article_embeddings=[embedded("a", [1.0])]).store
    for _ in range(2):
        store.upsert(
            "article_embeddings",
            store.read("article_embeddings").withColumn("embedding", lit([2.0])),
        )
    store.compact("article_embeddings", 2)
    desk.land(article_embeddings=[embedded("b", [3.0])])
    assert collect_by_key(desk.table("article_embeddings"), "news_id", "embedding") == {
        "a": [2],
        "b": [3],
    }


def test_updates_overwrite_with_nulls_and_set_updated_at_on_all_matched_rows(
    spark, desk
):
    raw_news_df = desk.land(
        raw_news=[article(news_id, "Título", primary_tag="ma") for news_id in "abc"]
    ).store.read("raw_news")
    changes_df = spark.createDataFrame(
        [("a", None), ("b", "ma"), ("z", "ma")], "news_id string, primary_tag string"
    )
    updated_df = relational.apply_updates(raw_news_df, changes_df, NOW)
    assert collect_by_key(
        updated_df, "news_id", "primary_tag", "headline_original", "updated_at"
    ) == {
        "a": (None, "Título", NOW),
        "b": ("ma", "Título", NOW),
    }


@pytest.fixture
def many_ranges(spark):
    """Yield randomly ordered rows with AQE coalescing disabled, so the small dataset spans multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = list(range(500))
    random.Random(1).shuffle(values)
    yield spark.createDataFrame(
        [(value, value % 3) for value in values], "value int, tie int"
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_row_number_is_consecutive_across_partitions(many_ranges):
    values_by_row_number = collect_by_key(
        relational.with_global_row_number(many_ranges, [desc("tie"), "value"], "place"),
        "place",
        "value",
    )
    assert values_by_row_number == dict(
        enumerate(sorted(range(500), key=lambda value: (-(value % 3), value)), start=1)
    )


def test_running_max_carries_across_all_null_partitions(many_ranges):
    sparse_col = expr("if(value IN (3, 490), value, NULL)")
    running_max = collect_by_key(
        relational.with_running_max(many_ranges, ["value"], sparse_col, "earlier"),
        "value",
        "earlier",
    )
    assert running_max == {
        value: max((m for m in (3, 490) if m < value), default=None)
        for value in range(500)
    }


def test_salted_lookup_join_matches_left_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS fact")
    joined_df = relational.salted_lookup_join(skewed_df, lookup_df, ["key"], "id")
    assert collect_by_key(joined_df, "id", "fact") == collect_by_key(
        skewed_df.join(lookup_df, "key", "left"), "id", "fact"
    )
    for max_lookup_rows in (39, 40):
        assert collect_by_key(
            relational.lookup_join(skewed_df, lookup_df, "key", "id", max_lookup_rows),
            "id",
        ) == collect_by_key(joined_df, "id")


@pytest.mark.parametrize("size", [None, Size(10, BROADCAST_BYTES + 1)])
def test_filter_by_keys_returns_same_rows_with_or_without_broadcast(spark, size):
    filtered_df = relational.filter_by_keys(
        spark.range(100), spark.range(10), "id", size
    )
    assert collect_by_key(filtered_df, "id").keys() == set(range(10))
