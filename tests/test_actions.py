"""Tests for size measurement, concurrent actions and size-based join strategies."""

import threading

import pytest

from newsloom import actions, bloom, relational
from newsloom.actions import BROADCAST_BYTES, ROW_BYTES, Size
from newsloom.session import configured
from tests.support import collect_by_key


def test_size_includes_string_bytes(spark):
    df = spark.createDataFrame([(1, "ação"), (2, None)], "id long, text string")
    assert actions.measure_size(df) == Size(2, 2 * (ROW_BYTES + 16) + 6)
    materialized_df, size = actions.materialize_with_size(df, "text")
    assert (
        size == Size(2, 2 * (ROW_BYTES + 8) + 6)
        and materialized_df.collect() == df.collect()
    )
    assert (
        actions.measure_size(df.limit(0))
        == actions.measure_size(df.join(df.filter("id > 2"), "id", "semi"))
        == (0, 0)
    )


def test_few_very_long_keys_exceed_broadcast_threshold(spark):
    assert not actions.measure_size(
        spark.range(130).selectExpr("repeat('x', 1048576) AS link")
    ).fits


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=30)
    results = []

    def failing_action():
        barrier.wait()
        raise OSError("failed for the test")

    def count_action():
        barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(OSError, match="for the test"):
        actions.run_concurrently(spark, failing_action, count_action)
    assert results == [5]


def test_temporary_configs_are_reverted_and_never_override_session_configs(spark):
    preset_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(preset_key)
    with configured(spark, {preset_key: "77", unset_key: "77"}):
        assert (spark.conf.get(preset_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert (spark.conf.get(preset_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    links_df = spark.range(200_000).selectExpr(
        "id", "'https://alfa.example/' || id AS link"
    )
    filtered_df = bloom.bloom_prefilter(
        links_df, links_df.filter("id < 20000").select("link"), 20_000
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 400


def test_filter_by_keys_is_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    keys_df = spark.range(3000).selectExpr("int(if(id % 3 = 0, 0, id)) AS id")
    filtered_df = relational.filter_by_keys(
        spark.range(9000), keys_df, "id", Size(3000, BROADCAST_BYTES + 1)
    )
    assert collect_by_key(filtered_df, "id").keys() == {
        0,
        *(key for key in range(3000) if key % 3),
    }


@pytest.mark.parametrize("size", [Size(4, 0), Size(4, BROADCAST_BYTES + 1)])
def test_join_wide_table_matches_left_join(spark, size):
    wide_df = spark.range(2, 50).selectExpr(
        "id", "if(id = 3, NULL, array(id)) AS vector"
    )
    joined_df = relational.join_wide_table(spark.range(4), wide_df, "id", size)
    assert collect_by_key(joined_df, "id", "vector") == {
        0: None,
        1: None,
        2: [2],
        3: None,
    }
