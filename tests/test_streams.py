"""Streaming tests that replay the sample tables in micro-batches, fail mid-batch and restart."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from newsloom.plans import sitemap
from newsloom.sources.store import COMPACTION_THRESHOLD, Store
from newsloom.streaming import articles, feeds, monitoring, repeats, results_sql
from newsloom.streaming.runner import Pace
from tests import brute_force
from tests.support import (
    ago,
    article,
    assert_same_as_sql,
    assert_same_rows,
    make_embedding,
    embedded,
    feed,
    collect_by_key,
    make_feed_payload,
    make_publication,
    read_rows,
    get_sample_dir,
    write,
)


def in_order(table, *columns):
    return sorted(
        read_rows(get_sample_dir(), table),
        key=lambda row: [row[name] for name in columns],
    )


def shuffle_rows(table):
    rows = read_rows(get_sample_dir(), table)
    return random.Random(3).sample(rows, len(rows))


@pytest.fixture
def deliver(desk, monkeypatch):
    """Return a function that runs a stream over three input files, failing once and restarting.

    The failure is injected just after the second write to ``output_table``.
    """

    def run(
        stream, input_table, rows, output_table, static_tables=(), redelivered_rows=()
    ):
        desk.land(**{name: read_rows(get_sample_dir(), name) for name in static_tables})
        batch_size = len(rows) // 3
        for batch in (
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            [*rows[2 * batch_size :], *redelivered_rows],
        ):
            desk.land(**{input_table: batch})
        written_tables, original_write = [], Store._write

        def failing_write(store, name, *args):
            result = original_write(store, name, *args)
            written_tables.append(name)
            if name == output_table and written_tables.count(output_table) == 2:
                raise OSError("stopped for the test")
            return result

        monkeypatch.setattr(Store, "_write", failing_write)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            desk.run(stream, pace=Pace(files_per_batch=1))
        return desk.run(stream, pace=Pace(files_per_batch=1))

    return run


def test_ingest_stream_matches_reference_after_restart(deliver, desk):
    payloads = in_order("feed_payloads", "fetched_at", "payload_id")
    static_tables = ("source_registry", "raw_news")
    rows = deliver(
        feeds.ingest_stream,
        "feed_payloads",
        payloads,
        "raw_news",
        static_tables,
        redelivered_rows=payloads[:40],
    )
    assert_same_rows(
        rows,
        list(
            brute_force.expected_ingested_articles(
                payloads, *(read_rows(get_sample_dir(), name) for name in static_tables)
            )
        ),
    )
    rejected_keys = [
        (row["payload_id"], row["item_no"]) for row in desk.table("refused_feed_input")
    ]
    assert len(rejected_keys) == len(set(rejected_keys)) > 0


def make_rss_payload(payload_id, *links, **overrides):
    items = "".join(
        f"<item><title>{link} in {payload_id}</title><link>{link}</link></item>"
        for link in links
    )
    return make_feed_payload(
        payload_id, f"<rss><channel>{items}</channel></rss>", **overrides
    )


def test_ingest_drops_duplicates_before_raw_news_lookup_across_restarts(
    spark, desk, monkeypatch
):
    original_ingest_items = feeds.ingest_items
    calls = []

    def spy_ingest_items(store, parsed_df, items_df, *args):
        calls.append(
            (
                sorted(collect_by_key(parsed_df, "payload_id")),
                sorted({row.link for row in items_df.collect()}),
            )
        )
        return original_ingest_items(store, parsed_df, items_df, *args)

    monkeypatch.setattr(feeds, "ingest_items", spy_ingest_items)
    desk.land(
        source_registry=[feed("Alfa")], raw_news=[article("stored", source_url="old")]
    )
    first_batch = [make_rss_payload(2, "a", "b", "a"), make_rss_payload(1, "b", "old")]
    desk.land(feed_payloads=first_batch).run(feeds.ingest_stream)
    desk.land(feed_payloads=first_batch).land(
        feed_payloads=[
            *first_batch,
            make_rss_payload(3, "old", "a", "c", fetched_at=ago(days=-900)),
        ]
    )
    rows = desk.run(feeds.ingest_stream, pace=Pace(files_per_batch=1))
    assert calls == [([1, 2], ["a", "b", "old"]), ([3], ["c"])]
    assert collect_by_key(rows, "source_url", "headline_original") == {
        "a": "a in 2",
        "b": "b in 1",
        "c": "c in 3",
    }
    assert any(Path(desk.settings.state_dir).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_ingest_picks_up_newly_enabled_feed(desk, monkeypatch):
    original_ingest_items = feeds.ingest_items
    original_run_stream = feeds.run_stream
    triggers = []

    def enable_feed_and_ingest(store, *args):
        if len(triggers) == 1:
            desk.land(source_registry=[feed("Beta")])
        return original_ingest_items(store, *args)

    def patched_run_stream(stream, store, name, trigger, *args):
        triggers.append(trigger)
        if len(triggers) == 2:
            desk.land(feed_payloads=[make_rss_payload(3, "b", source_name="Beta")])
        return original_run_stream(
            stream, store, name, trigger if len(triggers) == 1 else Pace(), *args
        )

    monkeypatch.setattr("newsloom.streaming.runner.RECHECK_SECONDS", 1)
    monkeypatch.setattr(feeds, "ingest_items", enable_feed_and_ingest)
    monkeypatch.setattr(feeds, "run_stream", patched_run_stream)
    desk.land(
        source_registry=[feed("Alfa")],
        feed_payloads=[
            make_rss_payload(1, "a"),
            make_rss_payload(2, "b", source_name="Beta"),
        ],
    )
    rows = desk.run(feeds.ingest_stream, pace=Pace(interval="1 second"))
    assert collect_by_key(rows, "source_url", "source_name") == {
        "a": "Alfa",
        "b": "Beta",
    }


def test_micro_batches_only_append_to_raw_news(desk):
    desk.land(source_registry=[feed("Alfa")], raw_news=[article("stored")])
    for payload_id in range(2 * COMPACTION_THRESHOLD):
        desk.land(
            feed_payloads=[make_rss_payload(payload_id, "same", f"link {payload_id}")]
        )
    assert (
        len(desk.run(feeds.ingest_stream, pace=Pace(files_per_batch=1)))
        == 2 * COMPACTION_THRESHOLD + 1
    )
    assert [commit.kind for commit in desk.store.commits("raw_news")] == [
        "append"
    ] * 2 * COMPACTION_THRESHOLD


def test_triage_stream_matches_sql_after_restart(deliver):
    replies = shuffle_rows("model_replies")
    rows = deliver(
        articles.triage_stream,
        "model_replies",
        replies,
        "triage_decisions",
        ["raw_news"],
        replies[:99],
    )
    assert_same_as_sql(rows, results_sql.TRIAGE_DECISIONS, get_sample_dir())


def test_top_k_stream_matches_sql_after_restart(deliver):
    rows = deliver(
        articles.top_k_stream,
        "raw_news",
        shuffle_rows("raw_news"),
        "slot_standings",
        ["source_registry"],
    )
    assert_same_as_sql(rows, results_sql.SLOT_STANDINGS, get_sample_dir())


def test_published_upsert_stream_matches_sql_after_restart(deliver, desk):
    writes = in_order("published_writes", "sent_at", "write_id")
    rows = deliver(
        articles.published_upsert_stream,
        "published_writes",
        writes,
        "write_ledger",
        ["published_news"],
        writes,
    )
    assert_same_as_sql(rows, results_sql.MERGED_WRITES, get_sample_dir())
    assert collect_by_key(desk.table("refused_writes"), "write_id")


def test_dedup_stream_matches_sql_after_restart(deliver, desk):
    embeddings = in_order("article_embeddings", "embedded_at", "news_id")
    rows = deliver(
        repeats.dedup_stream, "article_embeddings", embeddings, "recent_vectors"
    )
    assert_same_as_sql(rows, results_sql.DUPLICATE_VERDICTS, get_sample_dir())
    assert len(desk.table("recent_vectors")) < 0.8 * len(embeddings)


def test_sitemap_runs_stream_matches_sql_after_restart(deliver):
    rows = deliver(
        monitoring.sitemap_runs_stream,
        "sitemap_log",
        shuffle_rows("sitemap_log"),
        "sitemap_health",
    )
    assert_same_as_sql(rows, results_sql.SITEMAP_HEALTH, get_sample_dir())


def test_feed_outages_stream_matches_sql_after_restart(deliver):
    polls = shuffle_rows("feed_payloads")
    rows = deliver(
        monitoring.feed_outages_stream,
        "feed_payloads",
        polls,
        "feed_outages",
        redelivered_rows=polls,
    )
    assert_same_as_sql(rows, results_sql.FEED_OUTAGES, get_sample_dir())


def test_late_arriving_poll_merges_two_outages(desk):
    times = [
        ago(minutes=270, microseconds=1),
        ago(minutes=180),
        ago(minutes=0),
        ago(minutes=90),
    ]
    failures = [
        make_feed_payload(payload_id, fetched_at=time, http_status=None)
        for payload_id, time in enumerate(times)
    ]
    assert (
        len(desk.land(feed_payloads=failures[:3]).run(monitoring.feed_outages_stream))
        == 3
    )
    outages = desk.land(feed_payloads=failures[3:]).run(monitoring.feed_outages_stream)
    assert collect_by_key(outages, "started_at", "ended_at", "timeouts") == {
        times[0]: (times[0], 1),
        times[1]: (times[2], 3),
    }


def test_slug_replaced_in_earlier_batch_stays_reserved(desk):
    desk.land(
        published_news=[make_publication("a", slug="first")],
        published_writes=[write(1, "a", slug="second")],
    )
    desk.land(published_writes=[write(2, "b", slug="first")])
    rows = desk.run(articles.published_upsert_stream, pace=Pace(files_per_batch=1))
    assert collect_by_key(rows, "news_id", "slug") == {"a": "second"}


def test_embedding_at_window_boundary_is_not_evicted(desk):
    age_days_by_id = {"gone": 20, "edge": 5}
    older_embeddings = [
        embedded(news_id, make_embedding(1), embedded_at=ago(days=days))
        for news_id, days in age_days_by_id.items()
    ]
    desk.land(
        article_embeddings=[
            *older_embeddings,
            embedded("a", None, embedded_at=ago(days=0)),
        ]
    )
    desk.land(
        article_embeddings=[embedded("b", make_embedding(1), embedded_at=ago(days=0))]
    )
    rows = desk.run(repeats.dedup_stream, pace=Pace(files_per_batch=1))
    assert collect_by_key(rows, "news_id", "dup_news_id") == {
        "gone": None,
        "edge": None,
        "a": None,
        "b": "edge",
    }
    assert collect_by_key(desk.table("recent_vectors"), "id").keys() == {"edge", "b"}


def test_sitemap_health_counts_pipeline_runs_and_ignores_uncommitted_writes(desk):
    desk.run(sitemap.sitemap_sync_on_publish)
    uncommitted_writer = (
        desk.store.read("sitemap_log").selectExpr("*", "2 AS commit_no").write
    )
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{desk.settings.state_dir}/sitemap_log/00000002-append")
    assert collect_by_key(
        desk.run(monitoring.sitemap_runs_stream), "run_type", "runs"
    ) == {"sync_on_publish": 1}
