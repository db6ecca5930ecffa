"""Tests for feeds, the registry, keyword jobs and exports. The malformed feeds and files are synthetic."""

import csv

import pytest

from newsloom.plans import keywords
from tests import brute_force
from tests.support import article, feed, collect_by_key, read_rows, get_sample_dir


def rss(*items):
    return f"<rss><channel><title>Canal</title>{''.join(f'<item>{item}</item>' for item in items)}</channel></rss>"


@pytest.fixture(scope="module")
def items():
    return brute_force.feed_items(read_rows(get_sample_dir(), "feed_payloads"))


def test_requeues_articles_blocked_only_by_removed_terms(desk):
    headlines = {"a": "Alfa ESTREIA na bolsa", "b": "Estreia de filme", "c": None}
    desk.land(
        raw_news=[
            article(news_id, headline, status="pending")
            for news_id, headline in headlines.items()
        ]
    )
    filter_results = desk.run(
        keywords.keyword_sieve, blocked_terms=("filme", "estreia")
    )
    assert collect_by_key(filter_results, "news_id", "matched_terms") == {
        "a": "estreia",
        "b": "estreia,filme",
        "c": "",
    }
    assert collect_by_key(
        desk.run(keywords.keyword_requeue), "news_id", "requeued", "status"
    ) == {
        "a": (True, "triagem_llm"),
        "b": (False, "rejected"),
        "c": (False, "triagem_llm"),
    }
    assert not any(row["requeued"] for row in desk.run(keywords.keyword_requeue))


def write_export(path, columns, rows, line_terminator, trailing_text=""):
    defaults = {
        "status": "approved",
        "created_at": "2025-01-02T03:04:05.000006Z",
        "updated_at": "2025-01-02T03:04:05Z",
    }
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_terminator)
        writer.writeheader()
        writer.writerows(defaults | row for row in rows)
        file.write(trailing_text)
    return str(path)
