"""Tests for sharding: size balance, row ordering and the query plan."""

import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import concat, expr, lit, spark_partition_id

from newsloom.llm import jobs, sharding
from tests.llm.support import documents, collect_id_text_pairs, with_colliding_columns
from tests.support import collect_by_key, read_rows, rows_of, get_sample_dir


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, after asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return {
        shard_id: sum(row["size"] for row in shard)
        for shard_id, shard in shards.items()
    }


def test_sample_shards_are_balanced(spark):
    sizes = {
        doc["doc_id"]: len(doc["text"].encode()) + 1
        for doc in read_rows(get_sample_dir(), "documents")
    }
    rows = rows_of(jobs.shard_plan(spark, get_sample_dir()))
    assert collect_by_key(rows, "doc_id", "size") == sizes
    assert get_shard_sizes(rows) == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), abs=max(sizes.values())
    )


def test_checksums_are_computed_from_sharded_text(spark, monkeypatch):
    def assign_and_modify_text(docs, shards):
        return sharding.assign_shards(docs, shards).withColumn(
            "text", concat("text", lit("!"))
        )

    monkeypatch.setattr(jobs, "assign_shards", assign_and_modify_text)
    expected = {
        doc["doc_id"]: zlib.crc32(f"{doc['text']}!".encode())
        for doc in read_rows(get_sample_dir(), "documents")
    }
    assert (
        collect_by_key(jobs.shard_plan(spark, get_sample_dir()), "doc_id", "text_crc32")
        == expected
    )


def test_heavily_duplicated_text_is_split_across_shards(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same text', string(id)) AS text"
    )
    sizes = get_shard_sizes(rows_of(sharding.assign_shards(docs, 8)))
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=2 * sharding.TOLERANCE
    )


def test_shards_are_ordered_by_skewed_key_regardless_of_partition_count(spark):
    results = []
    for num_partitions in (2, 23):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs = session.range(3000).selectExpr(
            "id AS doc_id", "repeat('é', int(id % 50)) AS text"
        )
        sharded_df = sharding.assign_shards(
            docs, 3, key=expr("nullif(doc_id * doc_id * doc_id, 0)")
        )
        results.append(collect_by_key(sharded_df, "doc_id", "shard", "slot"))
    assert results[0] == results[1] and sorted(results[0], key=results[0].get) == list(
        range(3000)
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    sharding.assign_shards(
        spark.read.parquet(f"{get_sample_dir()}/documents.parquet"), 8
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_edge_case_rows_survive_parquet_round_trip(spark, tmp_path):
    docs = with_colliding_columns(
        documents(
            spark,
            [(1, None), (2, ""), (3, "x" * 2_000_000), (None, "é"), (4, "a"), (4, "a")],
        )
    )
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = rows_of(written_df)
    assert (
        collect_id_text_pairs(written_df) == collect_id_text_pairs(docs)
        and sum(get_shard_sizes(rows).values()) == 2_000_010
    )
    assert {(row["part"], row["sort_key"], row["a.b"]) for row in rows} == {
        ("caller's",) * 3
    }


def test_zero_tolerance_splitters_match_nearest_boundaries_of_full_sort(spark):
    rng = random.Random(0)
    rows = sorted(
        (
            rng.choice([7, rng.randint(-(10**12), 10**12)]),
            tiebreaker,
            rng.randint(1, 90),
        )
        for tiebreaker in range(300)
    )
    cumulative_bytes = list(accumulate((size for _, _, size in rows), initial=0))
    splitters = sharding.find_splitters(
        spark.createDataFrame(rows, "key long, tie long, size long"), [0] * 4
    )
    for i, splitter in enumerate(splitters, start=1):
        _, split_index = min(
            (abs(total - cumulative_bytes[-1] * i / 5), count)
            for count, total in enumerate(cumulative_bytes)
        )
        assert (splitter.rows_below, splitter.bytes_below) == (
            split_index,
            cumulative_bytes[split_index],
        )
        assert rows[split_index - 1][:2] < splitter.boundary <= rows[split_index][:2]


def test_range_partition_count_scales_with_data_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 100)
    sharded_df = sharding.assign_shards(
        documents(spark, {doc_id: f"{doc_id:09d}" for doc_id in range(200)}), 2
    )
    assert sharded_df.select(spark_partition_id()).distinct().count() == 20
