"""Tests for sitemap generation, the sitemap run log, and diagnostics."""

import bisect
from collections import defaultdict
from xml.etree import ElementTree

import pytest

from newsloom.plans import diagnostics, sitemap
from newsloom.plans.diagnostics_sql import STAGE_DELAYS
from tests.support import (
    NOW,
    Desk,
    address,
    ago,
    article,
    make_embedding,
    collect_by_key,
    make_publication,
    run_sql,
)


def read_sitemap_urls(path):
    return [element.text for element in ElementTree.parse(path).iterfind(".//{*}loc")]


def test_urls_are_escaped_once_and_robots_txt_references_sitemap(spark, tmp_path):
    desk = Desk(spark, tmp_path / "pasta com espaço")
    url = 'https://portal.example/p&d/<é>"d\'água"&amp;'
    urls = [
        address("a", url=url, lastmod=ago(microseconds=1)),
        address("due", expires_at=NOW),
    ]
    rows = desk.land(sitemap_urls=urls).run(
        sitemap.sitemap_files, state_dir=str(tmp_path / "state")
    )
    assert collect_by_key(rows, "lastmod", "loc") == {
        "2025-03-31T09:59:59Z": "https://portal.example/p&amp;d/&lt;é&gt;&quot;d&apos;água&quot;&amp;amp;"
    }
    assert read_sitemap_urls(desk.site / "news-sitemap.xml") == [url]
    assert (
        "Sitemap: https://portal.example/news-sitemap.xml"
        in (desk.site / "robots.txt").read_text()
    )


def test_empty_sitemap_is_valid(desk):
    assert (
        desk.run(sitemap.sitemap_files)
        == []
        == read_sitemap_urls(desk.site / "news-sitemap.xml")
    )


def test_large_sitemap_is_split_into_stable_shards(spark, desk, tmp_path):
    urls = [address(f"n{i}") for i in range(70)]
    desk.land(sitemap_urls=urls).run(sitemap.sitemap_files, max_entries=30)
    shards = [
        read_sitemap_urls(desk.site / url.rsplit("/", 1)[1])
        for url in read_sitemap_urls(desk.site / "news-sitemap.xml")
    ]
    assert max(map(len, shards)) <= 30
    assert sorted(url for shard in shards for url in shard) == sorted(
        row["url"] for row in urls
    )

    other_desk = Desk(spark, tmp_path / "other").land(
        sitemap_urls=[*reversed(urls), address("one more")]
    )
    other_desk.run(sitemap.sitemap_files, max_entries=30)
    assert len(other_desk.site_files().items() - desk.site_files().items()) == 1


def test_resharding_leaves_no_urls_in_stale_files(desk):
    urls = [address(f"n{i}") for i in range(12)]
    desk.land(sitemap_urls=urls)
    for max_entries in (10, 3, 50):
        desk.run(sitemap.sitemap_files, max_entries=max_entries)
        urls_by_file = {
            path.name: read_sitemap_urls(path) for path in desk.site.glob("*.xml")
        }
        article_urls = [
            url
            for shard in urls_by_file.values()
            for url in shard
            if "/noticias/" in url
        ]
        assert sorted(article_urls) == sorted(collect_by_key(urls, "url"))
        robots_sitemaps = [
            line.rsplit("/", 1)[1]
            for line in (desk.site / "robots.txt").read_text().splitlines()[3:]
        ]
        reachable = {
            *robots_sitemaps,
            *(
                url.rsplit("/", 1)[1]
                for name in robots_sitemaps
                for url in urls_by_file[name]
            ),
        }
        assert {
            name for name in urls_by_file if urls_by_file[name]
        } <= reachable and max(map(len, urls_by_file.values())) <= max_entries
    assert "news-sitemap-1-of-2.xml" in collect_by_key(
        desk.table("file_removals"), "file_path"
    )


def test_reused_file_is_no_longer_marked_for_removal(desk):
    desk.land(sitemap_urls=[address(f"n{i}") for i in range(12)])
    shard_files = {"news-sitemap-1-of-2.xml", "news-sitemap-2-of-2.xml"}
    for max_entries, expected_removals in (
        (10, set()),
        (50, shard_files),
        (10, set()),
        (50, shard_files),
    ):
        assert len(desk.run(sitemap.sitemap_files, max_entries=max_entries)) == 12
        assert (
            collect_by_key(desk.table("file_removals"), "file_path").keys()
            == expected_removals
        )


def test_files_are_regenerated_after_interrupted_run(desk, monkeypatch):
    def failing_write(*args):
        raise OSError("stopped for the test")

    desk.land(sitemap_urls=[address("a"), address("b", expires_at=ago(days=-1))]).run(
        sitemap.sitemap_files
    )
    original_files = desk.site_files()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("newsloom.folders.write_note", failing_write)
        desk.run(sitemap.sitemap_files, as_of=ago(days=-2))
    assert desk.site_files() != original_files
    desk.run(sitemap.sitemap_files)
    assert desk.site_files() == original_files


def test_sync_preserves_urls_rejects_collisions_and_writes_only_changes(desk):
    slugs = {"a": "new", "b": "a", "c": "x", "d": "x"}
    articles = [
        make_publication(news_id, slug=slug, category="ma")
        for news_id, slug in slugs.items()
    ]
    desk.land(published_news=articles, sitemap_urls=[address("a", is_indexable=False)])
    rows = collect_by_key(
        desk.run(sitemap.sitemap_sync_on_publish),
        "news_id",
        "url",
        "action",
        "sitemap_included_at",
    )
    assert rows == {
        "a": (address("a")["url"], "updated", None),
        "c": (address("x")["url"], "inserted", NOW),
    }

    mtimes = {path: path.stat().st_mtime_ns for path in desk.site.iterdir()}
    desk.run(sitemap.sitemap_sync_on_publish)
    assert {path: path.stat().st_mtime_ns for path in desk.site.iterdir()} == mtimes
    assert collect_by_key(desk.table("refused_addresses"), "news_id").keys() == {
        "b",
        "d",
    }
    log = collect_by_key(
        desk.table("sitemap_log"), "id", "committed", "url_count", "divergence_count"
    )
    assert log == {1: (True, 1, 3), 2: (False, 1, 3)}


def test_sitemap_is_submitted_only_once(desk):
    commit = {
        "id": 7,
        "run_type": "sync_on_publish",
        "ran_at": ago(hours=1),
        "xml_hash": "h",
        "committed": True,
    }
    desk.land(sitemap_log=[commit], sitemap_urls=[address("a")])
    calls = []
    assert [
        desk.run(sitemap.sitemap_submit, submit=calls.append)[0]["needs_submit"]
        for _ in range(2)
    ] == [True, False]
    assert calls == ["https://portal.example/news-sitemap.xml"]
    assert collect_by_key(desk.table("sitemap_log"), "id", "gsc_submitted_at") == {
        7: None,
        8: NOW,
    }


def test_hashes_match_if_and_only_if_contents_match(sample):
    rows = sample.run(sitemap.sitemap_changes)
    for row in rows:
        assert (row["old_hash"] == row["new_hash"]) == (
            row["file_state"] == "unchanged"
        )
        assert (row["old_hash"] is None, row["new_hash"] is None) == (
            not row["old_count"],
            not row["new_count"],
        )
    hashes = [row["new_hash"] for row in rows if row["new_hash"]]
    assert len(set(hashes)) == len(hashes)


def test_detects_constraint_violations(desk):
    articles_without_url = [article("c"), article("d")]
    desk.land(
        raw_news=[
            article("a", source_url="x"),
            article("b", source_url="x", status="Approved"),
            *articles_without_url,
        ],
        published_news=[
            make_publication("p", None, [1.0]),
            make_publication("q", "", make_embedding(0)),
            make_publication("q"),
        ],
    )
    assert sorted(
        tuple(row.values()) for row in desk.run(diagnostics.table_constraints)
    ) == [
        ("published_news", "p", "bad_embedding"),
        ("published_news", "p", "headline_null"),
        ("published_news", "q", "key_repeated"),
        ("raw_news", "a", "source_url_repeated"),
        ("raw_news", "b", "bad_status"),
        ("raw_news", "b", "source_url_repeated"),
    ]


def test_approx_latency_percentiles_are_within_rank_tolerance(sample):
    delays = defaultdict(list)
    for row in run_sql(STAGE_DELAYS, sample.tables_dir):
        delays[row["source_name"], row["stage"]].append(row["seconds"])
    rows = sample.run(diagnostics.stage_latency_approx)
    assert len(rows) == len(delays)
    for row in rows:
        exact = sorted(delays[row["source_name"], row["stage"]])
        assert (row["delay_count"], row["max_seconds"]) == (len(exact), exact[-1])
        for p in (50, 90, 99):
            value = row[f"p{p}_seconds"]
            tolerance = 0.01 * len(exact) + 1
            assert (
                exact.index(value) + 1 - tolerance
                <= p / 100 * len(exact)
                <= bisect.bisect(exact, value) + tolerance
            )


def test_latency_keeps_negative_delays_and_skips_nulls(desk):
    raw_articles = [
        article("a", collected_at=ago(milliseconds=1500), published_source_at=NOW),
        article("b", collected_at=NOW),
    ]
    desk.land(
        raw_news=raw_articles,
        published_news=[make_publication("a", published_at=NOW)],
        sitemap_urls=[address("a")],
    )
    delays = collect_by_key(
        desk.run(diagnostics.stage_latency_approx),
        "stage",
        "source_name",
        "delay_count",
        "p50_seconds",
    )
    assert delays == {"collect": (None, 1, -1.5), "publish": (None, 1, 18_000)}
