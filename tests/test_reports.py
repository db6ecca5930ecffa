"""Boundary tests for reports and maintenance jobs, with hand-computed expected values."""

from datetime import UTC, date, datetime

from newsloom.plans import diagnostics, sitemap
from tests.support import (
    NOW,
    address,
    ago,
    article,
    collect_by_key,
    make_publication,
    reply,
)


def make_labelled_pair(id_a, id_b, is_duplicate):
    return {
        "id_a": id_a,
        "id_b": id_b,
        "is_duplicate": is_duplicate,
        "labelled_at": NOW,
    }


def to_tuple_set(rows):
    return {tuple(row.values()) for row in rows}


def test_sitemap_log_audit_compares_each_run_with_last_commit(desk):
    runs = [
        ("a", True),
        ("a", True),
        ("a", False),
        ("b", False),
        (None, True),
        ("a", True),
    ]
    defaults = {"run_type": "sync_on_publish", "ran_at": NOW, "robots_hash": "r"}
    log = [
        {"id": i, "xml_hash": xml_hash, "committed": committed, **defaults}
        for i, (xml_hash, committed) in enumerate(runs)
    ]
    desk.land(sitemap_log=log)
    assert collect_by_key(
        desk.run(sitemap.sitemap_log_audit), "id", "previous_id", "verdict"
    ) == {
        0: (None, "committed"),
        1: (0, "needless_commit"),
        2: (1, "unchanged"),
        3: (1, "missed_commit"),
        4: (1, "no_hash"),
        5: (4, "committed"),
    }


def test_sitemap_divergence_reports_every_cause(desk):
    urls = [address(news_id) for news_id in ("fine", "orphan", "gone")] + [
        address("closed", status="deleted", is_indexable=False),
        address("hidden", is_indexable=False, expires_at=NOW),
        address("due", expires_at=NOW),
    ]
    live_articles = [
        make_publication(news_id)
        for news_id in ("fine", "unlisted", "closed", "hidden", "due")
    ]
    desk.land(
        sitemap_urls=urls,
        published_news=[
            *live_articles,
            make_publication("gone", publication_status="expired"),
        ],
    )
    assert collect_by_key(
        desk.run(sitemap.sitemap_divergence), "news_id", "delta", "cause"
    ) == {
        "unlisted": (1, "no_address"),
        "closed": (1, "address_closed"),
        "hidden": (1, "hidden"),
        "due": (1, "overdue"),
        "orphan": (-1, "no_article"),
        "gone": (-1, "article_expired"),
    }


def test_cross_table_audit_reports_every_inconsistency(desk):
    desk.land(
        raw_news=[
            article("fine", status="published"),
            article("lost", status="published"),
            article("a"),
        ],
        published_news=[
            make_publication(
                "fine",
                slug="fine",
                category="ma",
                published_at=ago(days=30, microseconds=-1),
            ),
            make_publication("a", slug="a", published_at=ago(days=30)),
            make_publication("b", publication_status="expired"),
        ],
        expired_news=[
            {"news_id": news_id, "headline": ""} for news_id in ("a", "stray")
        ],
        sitemap_urls=[address(news_id) for news_id in ("fine", "a", "stray")],
    )
    assert to_tuple_set(desk.run(diagnostics.cross_table_audit)) == {
        ("lost", "article_missing"),
        *(
            ("a", problem)
            for problem in (
                "raw_not_marked",
                "overdue",
                "archived_but_live",
                "address_stale",
            )
        ),
        *(("b", problem) for problem in ("raw_missing", "not_archived")),
        *(("stray", problem) for problem in ("archive_orphan", "address_orphan")),
    }


def test_reply_quality_deduplicates_replies_and_counts_retries_across_days(desk):
    """The malformed replies are synthetic."""
    replies = [
        *[reply(1, "a", "triage", None, replied_at=ago(hours=10, microseconds=1))] * 2,
        reply(2, "a", "triage", '{"relevante": "true"}', replied_at=ago(hours=10)),
        reply(3, "b", "triage", '{"relevante": false}'),
        reply(4, "a", "other", "{}"),
    ]
    assert to_tuple_set(
        desk.land(model_replies=replies).run(diagnostics.model_reply_quality)
    ) == {
        ("triage", date(2025, 3, 30), 1, 0, 1, 0),
        ("triage", date(2025, 3, 31), 2, 1, 0, 1),
        ("other", date(2025, 3, 31), 1, 0, 0, 0),
    }


def test_source_funnel_groups_by_local_week(desk):
    flags = [
        "rejected_keyword",
        "rejected_triagem_REVISAR: x",
        "rejected_verifica: x",
        "rejected_nao_top3",
    ]
    monday = datetime(2025, 3, 31, 3, tzinfo=UTC)
    sunday = datetime(2025, 3, 31, 2, 59, 59, tzinfo=UTC)
    rejected = [
        article(flag, None, "rejected", qa_flags=flag, created_at=monday)
        for flag in flags
    ]
    desk.land(
        raw_news=[
            *rejected,
            article("waits", None, "pending", qa_flags=None, created_at=sunday),
        ]
    )
    assert to_tuple_set(
        desk.land(published_news=[make_publication("waits")]).run(
            diagnostics.source_funnel
        )
    ) == {
        (None, date(2025, 3, 31), 4, 0, 1, 1, 1, 1, 0, 0.25),
        (None, date(2025, 3, 24), 1, 1, 0, 0, 0, 0, 1, 0),
    }
