"""Tests for physical plan properties that matter on a cluster, where no table is small enough to broadcast."""

import re

import pytest

from newsloom import cli, folders
from newsloom.operators import replay, selection, sitemap
from newsloom.operators.duplicates import Batch
from newsloom.relational import filter_by_keys
from newsloom.settings import DEFAULT_SETTINGS
from newsloom.sources.store import Store
from tests.support import get_sample_dir


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function that returns the plans of a command's checkpoints, followed by the plan of its result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def explain(name):
        cli.discover_commands()[name](spark, get_sample_dir("sf0.001")).explain()
        return capsys.readouterr().out

    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for option, value in options.items():
        spark.conf.set(option, value)
    yield explain
    for option in options:
        spark.conf.unset(option)


def get_scan_stages(plan, table):
    """Return the operators between each scan of `table` and the next exchange."""
    lines = plan.splitlines()
    scan_indices = [i for i, line in enumerate(lines) if f"{table}.parquet" in line]
    assert scan_indices
    return [
        "\n".join(lines[:i]).rsplit("Exchange ", 1)[1].split("\n", 1)[1]
        for i in scan_indices
    ]


@pytest.mark.parametrize("name", ["sitemap_status"])
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("summary_parse", "model_replies"),
        ("summary_requests", "article_pages"),
        ("constraint_violations", "published_writes"),
    ],
)
def test_skewed_logs_are_reduced_before_first_shuffle(plan_of, name, table):
    assert all(
        re.search("Aggregate|WindowGroupLimit", stage)
        for stage in get_scan_stages(plan_of(name), table)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("summary_requests", "article_pages"),
    ],
)
def test_pages_and_replies_are_filtered_to_batch_before_shuffle(plan_of, name, table):
    assert all("LeftSemi" in stage for stage in get_scan_stages(plan_of(name), table))


@pytest.mark.parametrize(
    ("name", "written", "table"),
    [
        ("published_upsert", "checked_writes", "published_news"),
        ("published_upsert", "published_news", "published_news"),
        ("markdown_documents", "markdown_export", "published_news"),
    ],
)
def test_write_filters_history_to_affected_rows_before_shuffle(
    plan_of, monkeypatch, name, written, table
):
    original_write = Store._write

    def explain_and_write(store, target, kind, df, label):
        if target == written:
            df.explain()
        return original_write(store, target, kind, df, label)

    monkeypatch.setattr(Store, "_write", explain_and_write)
    plan = plan_of(name).split("== Physical Plan ==")[1]
    assert all("LeftSemi" in stage for stage in get_scan_stages(plan, table))


def test_register_urls_filters_existing_urls_before_shuffle(spark, plan_of, capsys):
    store = Store(spark, get_sample_dir("sf0.001"))
    sitemap.register_urls(
        store.read("sitemap_urls"), store.read("published_news"), DEFAULT_SETTINGS
    ).explain()
    assert all(
        "LeftSemi" in stage
        for stage in get_scan_stages(capsys.readouterr().out, "sitemap_urls")
    )


def count_vector_shuffles(plan):
    """Count the shuffles between each scan of the article embeddings and the operator that scores them."""
    counts, lines = [], plan.splitlines()
    for i, line in enumerate(lines):
        if "article_embeddings.parquet" in line and "embedding:array" in line:
            ancestors = []
            depth = re.search(r"\w", line).start()
            for previous_line in reversed(lines[:i]):
                if (indent := re.search(r"\w|$", previous_line).start()) < depth:
                    ancestors = [*ancestors, previous_line]
                    depth = indent
            counts.append("\n".join(ancestors).split("InArrow")[0].count(" Exchange "))
    return counts


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 27])
def test_upserted_table_is_filtered_before_shuffle(
    spark, sample, plan_of, capsys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("newsloom.actions.BROADCAST_BYTES", broadcast_bytes)
    store = sample.store
    for _ in range(2):
        store.upsert("published_news", store.read("published_news"))
    for key in ("news_id", "slug"):
        filter_by_keys(
            store.read("published_news"),
            spark.range(1).selectExpr(f"string(id) AS {key}"),
            key,
        ).explain()
        plan = re.sub("embedding:array", "vectors.parquet", capsys.readouterr().out)
        assert all("LeftSemi" in stage for stage in get_scan_stages(plan, "vectors"))


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    scratch_dir = folders.create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(folders.qualify_path(spark, checkpoint_dir))


def get_vector_scan_stages(plan):
    """Return `get_scan_stages` for the article embeddings, excluding subqueries printed within a stage."""
    plan = re.sub(r"(?m)^([ :]*:) +[:+]- (Reused)?Subquery.*\n(\1.*\n)*", "", plan)
    return get_scan_stages(
        plan.replace("<news_id:string,embedding:array", "vectors.parquet"), "vectors"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 27])
def test_replay_scans_embeddings_once_for_all_comparisons(
    spark, plan_of, capsys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("newsloom.actions.BROADCAST_BYTES", broadcast_bytes)
    store = Store(spark, get_sample_dir("sf0.001"))
    approved_df = selection.with_slot(
        selection.approved(store.read("raw_news")), DEFAULT_SETTINGS
    )
    batch = Batch.of(approved_df, store.read("article_embeddings"))
    candidates_df = approved_df.select("news_id", "headline_original", "slot")
    replay._compare_candidates(
        batch, candidates_df, store.read("published_news"), 2, DEFAULT_SETTINGS
    ).explain()
    (stage,) = get_vector_scan_stages(f"Exchange \n{capsys.readouterr().out}")
    assert re.search("(?s)packed_vectors.*LeftSemi", stage)
