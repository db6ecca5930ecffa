"""Tests for reports on small inputs with nulls, ties and boundary values, with hand-computed expected results."""

from decimal import Decimal

from newsloom.plans import diagnostics, keywords, ranking, sitemap
from tests.support import (
    NOW,
    ago,
    article,
    make_embedding,
    collect_by_key,
    make_publication,
)

# Synthetic model replies.
RELEVANT_REPLY = '{"relevante": true, "categoria": "ma"}'
format_audit_reply = '{{"relevante_confirmado": {}, "categoria_correta": "{}", "score_core": {}, "score_materialidade": 80}}'.format


def values(rows):
    return sorted((tuple(row.values()) for row in rows), key=repr)


def test_statuses_are_ranked_by_count_then_name(desk):
    statuses = ["rejected", "rejected", "pending", "approved", "Approved"]
    desk.land(
        raw_news=[article(str(n), status=status) for n, status in enumerate(statuses)]
    )
    assert collect_by_key(
        desk.run(diagnostics.status_counts), "place", "status", "article_count"
    ) == {
        1: ("rejected", 2),
        2: ("Approved", 1),
        3: ("approved", 1),
        4: ("pending", 1),
    }


def test_null_triage_result_is_counted_separately_from_false(desk):
    triage_results = [None, None, False, True]
    desk.land(
        raw_news=[
            article(str(n), status="rejected", passed_triage=passed)
            for n, passed in enumerate(triage_results)
        ]
    )
    counts = collect_by_key(
        desk.run(diagnostics.triage_coherence), "passed_triage", "article_count"
    )
    assert counts == {None: 2, False: 1, True: 1}


def test_mean_score_includes_zeros_and_rounds_half_up(desk):
    desk.land(raw_news=[article("c", status="published", score="99")])
    assert values(desk.run(diagnostics.approved_score_stats)) == [(0, None, None, None)]
    desk.land(raw_news=[article("a", score="0"), article("b", score="80.50")])
    assert values(desk.run(diagnostics.approved_score_stats)) == [
        (2, Decimal("40.3"), Decimal("80.5"), 0)
    ]


def test_embedding_coverage_counts_recent_live_articles_with_null_embedding(desk):
    vectors = [
        make_embedding(1),
        make_embedding(0),
        [1.0],
        make_embedding(float("nan")),
    ]
    without_embedding = [
        make_publication("on the limit", published_at=ago(days=5)),
        make_publication("past it", published_at=ago(days=5, microseconds=1)),
        make_publication("expired", publication_status="expired"),
    ]
    desk.land(
        published_news=[
            *without_embedding,
            *(make_publication(str(n), "", vector) for n, vector in enumerate(vectors)),
        ]
    )
    (coverage,) = desk.run(diagnostics.embedding_coverage)
    assert coverage == {"total": 7, "with_embedding": 4, "usable": 1, "blind_spots": 1}


def test_recall_gap_returns_latest_50_flagged_articles(desk):
    flagged = [
        article(f"n{n:02d}", qa_flags="a REVISAR b", created_at=ago(days=n // 4))
        for n in range(52)
    ]
    unflagged = [
        article("lower", qa_flags="revisar", created_at=NOW),
        article("null", qa_flags=None, created_at=NOW),
    ]
    rows = desk.land(raw_news=[*unflagged, *reversed(flagged)]).run(
        diagnostics.recall_gap
    )
    assert collect_by_key(rows, "place", "news_id") == {
        n + 1: f"n{n:02d}" for n in range(50)
    }


def test_backlog_is_ranked_by_score_then_age_then_id(desk):
    articles = [
        article("unscored", score="0", created_at=ago(days=99)),
        article("b"),
        article("a"),
        article("older", created_at=ago(hours=5, microseconds=1)),
        article("best", score="90.01", created_at=NOW),
        article("out", status="published", score="100"),
    ]
    ids_by_rank = collect_by_key(
        desk.land(raw_news=articles).run(ranking.approved_ranked), "place", "news_id"
    )
    assert ids_by_rank == dict(
        enumerate(["best", "older", "a", "b", "unscored"], start=1)
    )


def test_keyword_audit_counts_whole_word_matches_once_per_article(desk):
    articles = [
        article("twice", "FILME, filme", qa_flags="rejected_keyword"),
        article("both", None, summary_original="Exposição e filme", passed_triage=True),
        article("part", "Filmes e cinemas", passed_triage=True),
        article("null", None),
    ]
    rows = desk.land(raw_news=articles).run(keywords.keyword_audit)
    metrics = collect_by_key(
        rows,
        "term",
        "is_blocked",
        "matches",
        "sole_matches",
        "keyword_rejected",
        "passed",
        "pool_share",
    )
    assert metrics["filme"] == (True, 2, 1, 1, 1, 0.5)
    assert metrics["exposicao"] == (False, 1, 0, 0, 1, 0.25)
    assert metrics["cinema"] == (True, 0, 0, 0, 0, 0.0)


def test_blocklist_candidates_require_min_length_article_count_and_reject_rate(desk):
    groups = [
        ("Série série gol", False, 19),
        ("serie", True, 1),
        ("Moda", False, 5),
        ("Show", False, 4),
    ]
    groups += [
        ("Show", None, 3),
        ("Bolsa", False, 18),
        ("Bolsa", True, 1),
        (None, False, 6),
    ]
    triage_results = [
        (headline, passed) for headline, passed, count in groups for _ in range(count)
    ]
    statuses = {True: "published", False: "rejected", None: "pending"}
    articles = [
        article(str(n), text, statuses[passed], passed_triage=passed)
        for n, (text, passed) in enumerate(triage_results)
    ]
    rows = desk.land(raw_news=articles).run(keywords.blocklist_candidates)
    metrics = collect_by_key(
        rows, "word", "articles", "rejected", "published", "reject_rate"
    )
    assert metrics == {"serie": (20, 19, 1, 0.95), "moda": (5, 5, 0, 1.0)}


def test_submission_is_due_until_last_committed_hash_is_submitted(desk):
    def make_log_entry(run_id, run_type, xml_hash, **overrides):
        return {
            "id": run_id,
            "run_type": run_type,
            "ran_at": NOW,
            "xml_hash": xml_hash,
            "committed": False,
            **overrides,
        }

    log = [
        make_log_entry(1, "gsc_submit", "old", gsc_submitted_at=NOW),
        make_log_entry(2, "sync_on_publish", "tied", committed=True),
        make_log_entry(3, "reconcile_expired", "new", committed=True, url_count=7),
        make_log_entry(4, "sync_on_publish", "uncommitted"),
        make_log_entry(5, "gsc_submit", "new"),
        make_log_entry(
            9, "sync_on_publish", "late", committed=True, ran_at=ago(days=1)
        ),
    ]
    assert values(desk.land(sitemap_log=log).run(sitemap.submission_due)) == [
        (7, "new", None, "old", True)
    ]
    desk.land(
        sitemap_log=[make_log_entry(6, "gsc_submit", "new", gsc_submitted_at=NOW)]
    )
    assert values(desk.run(sitemap.submission_due)) == [(7, "new", None, "new", False)]
