"""Tests for backtesting triage against historical decisions. All model responses are synthetic."""

import json
from collections import Counter
from decimal import Decimal

from newsloom.plans.backtest import triage_backtest
from newsloom.plans.triage_sql import RULE_VERDICTS
from tests import brute_force
from tests.support import (
    article,
    assert_same_rows,
    collect_by_key,
    read_recorded_requests,
    make_recording_model,
    run_sql,
)


def old_outcome(row):
    flags = row["qa_flags"] or ""
    if row["status"] in ("approved", "published") or flags == "rejected_nao_top3":
        return "approved"
    outcome_by_prefix = {
        "rejected_triagem": "triage_rejected",
        "rejected_verifica": "verify_rejected",
    }
    rejection = next(
        (
            outcome_by_prefix[prefix]
            for prefix in outcome_by_prefix
            if flags.startswith(prefix)
        ),
        None,
    )
    return rejection if row["status"] == "rejected" else None


def test_sample_backtest_matches_reference(sample):
    verdicts = run_sql(
        RULE_VERDICTS.replace("status = 'triagem_llm'", "true"), sample.tables_dir
    )
    categories = {
        row["news_id"]: row["category"]
        for row in verdicts
        if row["verdict"] == "relevant"
    }
    expected = []
    for row in filter(old_outcome, sample.table("raw_news")):
        was_approved = old_outcome(row) == "approved"
        category = categories.get(row["news_id"])
        score = None
        change = "lost" if was_approved else "still_rejected"
        if category:
            text = (row["raw_content"] or row["summary_original"] or "")[:4000]
            audit = brute_force.build_lenient_audit(
                f"{row['headline_original'] or ''}\n\nTEXTO: {text}\n\nX: {category}"
            )
            score = (
                Decimal("0.6") * audit["score_core"]
                + Decimal("0.4") * audit["score_materialidade"]
            )
            threshold_changes = {(True, False): "gate_up", (False, True): "gate_down"}
            category_change = (
                "same" if category == row["primary_tag"] else "recategorized"
            )
            change = (
                threshold_changes.get(
                    (score >= 80, row["relevance_score"] >= 80), category_change
                )
                if was_approved
                else "gained"
            )
        outcome = "approved" if category else "triage_rejected"
        new_fields = {
            "new_outcome": outcome,
            "new_category": category,
            "new_score": score,
        }
        expected.append(
            {
                "news_id": row["news_id"],
                "old_outcome": old_outcome(row),
                **new_fields,
                "change": change,
            }
        )
    assert_same_rows(sample.run(triage_backtest), expected)
    report = {
        (row["old_outcome"], row["change"]): row["articles"]
        for row in sample.table("backtest_reports")
    }
    assert report == Counter((row["old_outcome"], row["change"]) for row in expected)
    assert not sample.store.commits("raw_news") and not sample.store.has("model_calls")


def test_responses_are_validated_cached_per_prompt_version_and_retried_only_on_failure(
    desk, tmp_path
):
    def triage_response(task, request):
        if "busy" in request:
            return OSError("busy")
        return (
            "no idea"
            if "garbled" in request
            else '{"relevante": true, "categoria": "ma"}'
        )

    def audit_response(task, request):
        scores = {"score_core": 80, "score_materialidade": 80}
        return json.dumps(
            {
                "relevante_confirmado": "rumour" not in request,
                "categoria_correta": "ma",
                **scores,
            }
        )

    articles = [
        article("same", "same", score="80", primary_tag="ma"),
        article("untagged", "untagged", "published"),
        article("low", "low", "rejected", "79.99", qa_flags="rejected_nao_top3"),
        article("missed", "missed", "rejected", qa_flags="rejected_triagem_REVISAR: x"),
        article("rumour", "rumour", "rejected", qa_flags="rejected_verifica: x"),
        article("garbled", "garbled"),
        article("busy", "busy"),
        article("sieved", "sieved", "rejected", qa_flags="rejected_keyword"),
        article("queued", "queued", "triagem_llm", qa_flags="rejected_triagem: x"),
        article("unflagged", "unflagged", "rejected", qa_flags=None),
    ]
    models = {
        "model": make_recording_model(tmp_path / "first", triage_response),
        "audit_model": make_recording_model(tmp_path / "audit", audit_response),
    }
    rows = desk.land(raw_news=articles).run(triage_backtest, **models)
    assert collect_by_key(rows, "news_id", "new_outcome", "change") == {
        "same": ("approved", "same"),
        "untagged": ("approved", "recategorized"),
        "low": ("approved", "gate_up"),
        "missed": ("approved", "gained"),
        "rumour": ("verify_rejected", "still_rejected"),
        "garbled": ("triage_rejected", "lost"),
        "busy": (None, "unanswered"),
    }
    for version, num_triage_requests, num_audit_requests in (
        ("current", 8, 5),
        ("next", 15, 10),
    ):
        assert_same_rows(
            desk.run(triage_backtest, **models, prompt_version=version), rows
        )
        assert (
            len(read_recorded_requests(tmp_path / "first")),
            len(read_recorded_requests(tmp_path / "audit")),
        ) == (num_triage_requests, num_audit_requests)
    lost_rows = [
        row for row in desk.table("backtest_reports") if row["change"] == "lost"
    ]
    assert collect_by_key(
        lost_rows, "prompt_version", "articles", "invalid_answers"
    ) == {"current": (1, 1), "next": (1, 1)}
