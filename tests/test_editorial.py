"""Tests for page extraction, summaries and Markdown export. The malformed pages are synthetic."""

import json
import re

import pytest
import yaml

from newsloom.plans import editorial
from newsloom.plans.editorial_sql import EDITORIAL_COLUMNS
from tests import brute_force
from tests.support import (
    article,
    assert_same_rows,
    collect_by_key,
    page,
    make_publication,
    read_rows,
    reply,
    run_sql,
    get_sample_dir,
)


@pytest.fixture(scope="module")
def pages():
    return list(brute_force.extract_pages(read_rows(get_sample_dir(), "article_pages")))


@pytest.fixture(scope="module")
def approvals(pages):
    """Return the approved sample articles with their editorial columns, extracted page and source text."""
    columns_by_id = collect_by_key(
        run_sql(EDITORIAL_COLUMNS, get_sample_dir()), "news_id"
    )
    pages_by_id = collect_by_key(pages, "news_id")
    rows = []
    for row in read_rows(get_sample_dir(), "raw_news"):
        if row["status"] == "approved":
            extracted_page = pages_by_id.get(row["news_id"], {})
            text = extracted_page.get("body_text") or row["summary_original"] or ""
            rows.append(
                row
                | columns_by_id[row["news_id"]]
                | {"page": extracted_page, "text": text}
            )
    return rows


def test_sample_page_extraction(sample, pages):
    assert_same_rows(sample.run(editorial.page_extract), pages)


def test_sample_summary_requests(sample, approvals):
    expected = [
        {
            "news_id": row["news_id"],
            "origin": (
                "page"
                if row["page"].get("body_text")
                else "feed" if row["text"] else "none"
            ),
            "request": f"TÍTULO: {row['headline']}\nCATEGORIA: {row['primary_tag'] or ''}\n\n"
            f"TEXTO: {row['text'][:10000]}",
        }
        for row in approvals
        if row["relevance_score"] >= 80
    ]
    assert_same_rows(sample.run(editorial.summary_requests), expected)


def test_sample_extractive_summaries(sample, approvals):
    expected = []
    for row in approvals:
        text = " ".join(row["text"].split())
        sentence_ends = [
            *(match.end() for match in re.finditer(r"[.!?](?= )", text)),
            len(text),
        ]
        summary = text[
            : max((end for end in sentence_ends if end <= 1500), default=1500)
        ]
        expected.append(
            {
                "news_id": row["news_id"],
                "summary_full": summary or None,
                "too_short": len(summary) < 1000,
            }
        )
    assert_same_rows(sample.run(editorial.summarize_extractive), expected)


def test_sample_summary_audit(sample, approvals):
    def extract_numbers(text):
        return set(re.findall(r"[0-9]+(?:[.,][0-9]+)*", text))

    expected = []
    for row in (row for row in approvals if row["parsed"]):
        summary = row["summary_full"]
        hedged = bool(
            re.search("pode indicar|tende a|sinaliza", summary.split("\n")[-1].lower())
        )
        unsupported_count = len(
            extract_numbers(summary)
            - extract_numbers(f"{row['headline']} {row['text'][:10000]}")
        )
        passes = 1000 <= len(summary) <= 1500 and hedged and not unsupported_count
        checks = {
            "char_count": len(summary),
            "hedged": hedged,
            "unsupported_numbers": unsupported_count,
            "passes": passes,
        }
        expected.append({"news_id": row["news_id"], **checks})
    assert_same_rows(sample.run(editorial.summary_audit), expected)


def test_sample_markdown_round_trips_and_export_is_idempotent(sample, approvals):
    documents = collect_by_key(sample.run(editorial.markdown_documents), "news_id")
    eligible = [row for row in approvals if row["relevance_score"] >= 80]
    assert len({document["slug"] for document in documents.values()}) == len(eligible)
    for row in eligible:
        document = documents[row["news_id"]]
        _, front_matter, body = document["content"].split("---\n", 2)
        expected = {
            name: row[name]
            for name in ("headline", "category", "source_name", "source_url")
        }
        expected["image_url"] = row["page"].get("image_url") or row["image_url"]
        assert yaml.safe_load(front_matter).items() >= expected.items() and body == (
            row["summary_full"] or ""
        )
        assert re.fullmatch(r"[a-z0-9]+(-[a-z0-9]+)*", document["slug"])
        assert (
            document["file_path"]
            == f"news/{row['category'] or 'geral'}/{document['slug']}.md"
        )
    sample.run(editorial.markdown_documents)
    assert collect_by_key(sample.table("markdown_export"), "news_id") == documents


def test_page_extraction_handles_malformed_html(desk):
    cases = {
        "<!-- <meta property='og:image' content='old'> --><META CONTENT=' a?x=1&amp;y&copy=2 '\nPROPERTY=og:image>": (
            "a?x=1&y&copy=2",
            None,
        ),
        '<meta property="og:image:width" content="9"><meta data-content="no" content="it\'s>" property="og:image"/>': (
            "it's>",
            None,
        ),
        '<meta property="og:image" content=""><meta property="og:image" content="second">solto': (
            None,
            "solto",
        ),
        '<body>fora<ARTICLE id="a>b">um<script>"</article><!--"</script><p>dois</Article>três': (
            None,
            "um dois",
        ),
        "<body>fora<article> </article></body>": (None, None),
        "<title>t</title><body><articles>1 < 2&nbsp; &amp;lt; &lt;b&gt;<!-- aberto": (
            None,
            "1 < 2 &lt; <b>",
        ),
        "<article "
        + 'a="b" ' * 20_000
        + ">"
        + "<p>x" * 50_000: (None, " ".join("x" * 50_000)),
    }
    desk.land(article_pages=[page(i, str(i), html) for i, html in enumerate(cases)])
    extracted = collect_by_key(
        desk.run(editorial.page_extract), "fetch_id", "image_url", "body_text"
    )
    assert extracted == dict(enumerate(cases.values()))


def test_summary_source_falls_back_from_page_to_feed_to_null(desk):
    articles = [
        article(news_id, summary_original=" Do\u00a0\tfeed. ")
        for news_id in ("page", "feed")
    ]
    fetched_pages = [
        page(1, "page", "<p>Da página."),
        page(2, "page", "Erro", http_status=500),
        page(3, "feed", "<p>"),
    ]
    desk.land(
        raw_news=[*articles, article("none", summary_original="")],
        article_pages=fetched_pages * 2,
    )
    assert all(
        row["origin"] == row["news_id"] for row in desk.run(editorial.summary_requests)
    )
    summaries = collect_by_key(
        desk.run(editorial.summarize_extractive), "news_id", "summary_full"
    )
    assert summaries == {"page": "Da página.", "feed": "Do feed.", "none": None}


def test_audit_matches_full_numeric_tokens_and_checks_hedging_in_last_paragraph_only(
    desk,
):
    summaries = {
        "good": "1,5 e 2025." + "📉" * 981 + "\nTENDE A",
        "bad": "Sinaliza 1.5, 5 e 5.\nFim.",
        "blank": " \n",
    }
    reply_texts = [json.dumps({"resumo": summary}) for summary in summaries.values()]
    desk.land(
        raw_news=[
            article(news_id, "Em 2025", summary_original="R$ 1,5 bi")
            for news_id in summaries
        ],
        model_replies=[
            reply(i, news_id, "summary", reply_texts[i])
            for i, news_id in enumerate(summaries)
        ],
    )
    audit = collect_by_key(
        desk.run(editorial.summary_audit),
        "news_id",
        "char_count",
        "hedged",
        "unsupported_numbers",
        "passes",
    )
    assert audit == {"good": (1000, True, 0, True), "bad": (25, False, 2, False)}


def test_slugs_avoid_collisions_and_paths_prevent_directory_traversal(desk):
    articles = [
        article("a", "Igual"),
        article("b", "Igual"),
        article("c", "中文", primary_tag="../etc"),
        article("d"),
    ]
    initial_slugs = collect_by_key(
        desk.land(raw_news=articles).run(editorial.markdown_documents),
        "news_id",
        "slug",
    )
    publications = [
        make_publication("other", slug=initial_slugs["a"]),
        make_publication("b", slug="antigo"),
        make_publication("d", slug="d&ç"),
    ]
    rerun_docs = collect_by_key(
        desk.land(published_news=publications).run(editorial.markdown_documents),
        "news_id",
    )
    assert (
        initial_slugs["a"] != initial_slugs["b"]
        and rerun_docs["a"]["slug"] != initial_slugs["a"]
    )
    assert (rerun_docs["b"]["slug"], rerun_docs["d"]["slug"]) == (
        "antigo",
        initial_slugs["d"],
    )
    assert re.fullmatch(r"news/etc/[0-9a-f]+\.md", rerun_docs["c"]["file_path"])
