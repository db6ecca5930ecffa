"""Tests for model quality on holdout data and for offline embeddings."""

import itertools
from pathlib import Path

import numpy as np
import pytest

from newsloom.learning import embedding, same_event, text_models
from tests import brute_force
from tests.support import (
    ago,
    article,
    make_embedding,
    collect_by_key,
    make_publication,
    read_rows,
)

HOLDOUT_START = ago(days=14, hours=10)


def compute_roc_auc(rows):
    pos, neg = (
        np.array([row["probability"] for row in rows if row["actual"] is label])
        for label in (True, False)
    )
    return np.mean(np.sign(pos[:, None] - neg) + 1) / 2


def test_relevance_model_trains_only_on_labels_before_holdout(sample, desk):
    rows = sample.run(text_models.relevance_learned)
    assert compute_roc_auc(rows) >= 0.88
    assert sample.table("model_quality")[0]["value"] == pytest.approx(
        compute_roc_auc(rows), abs=0.005
    )
    assert list(Path(sample.settings.state_dir).glob("models/relevance*/*/metadata"))

    articles = read_rows(sample.tables_dir, "raw_news")
    relabelled = [
        row | {"passed_triage": False} if row["created_at"] >= HOLDOUT_START else row
        for row in articles
    ]
    rerun_rows = desk.land(raw_news=relabelled[::-1]).run(text_models.relevance_learned)
    assert collect_by_key(rerun_rows, "news_id", "probability") == collect_by_key(
        rows, "news_id", "probability"
    )


def test_category_accuracy(large):
    labelled = [row for row in large.run(text_models.category_learned) if row["actual"]]
    assert np.mean([row["predicted"] == row["actual"] for row in labelled]) >= 0.85


def test_score_model_outperforms_mean_baseline(large):
    train_rows = [
        row
        for row in read_rows(large.tables_dir, "raw_news")
        if row["created_at"] < HOLDOUT_START
    ]
    baseline = np.mean(
        [
            float(row["relevance_score"])
            for row in train_rows
            if row["relevance_score"] > 0
        ]
    )
    scored = [row for row in large.run(text_models.score_learned) if row["actual"]]
    actual, predicted = (
        np.array([float(row[column]) for row in scored])
        for column in ("actual", "predicted")
    )
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(baseline - actual).mean()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (text_models.relevance_learned, (True, False)),
        (text_models.category_learned, ("insolvencia", "emissao")),
        (text_models.score_learned, pytest.approx((90, 40), abs=2)),
    ],
)
def test_models_learn_simple_pattern_and_treat_null_as_empty(desk, job, expected):
    examples = [
        ("Alfa pede falência", "90", True, "insolvencia"),
        ("Beta emite debêntures", "40", False, "emissao"),
    ]
    train_rows = [
        article(
            str(i),
            headline,
            score=score,
            passed_triage=passed,
            primary_tag=tag,
            created_at=ago(days=20),
        )
        for i, (headline, score, passed, tag) in enumerate(examples * 15)
    ]
    holdout = {
        "one": "ALFA PEDE FALÊNCIA 📉",
        "other": "beta\temite debêntures",
        "null": None,
        "empty": "",
    }
    desk.land(
        raw_news=[
            *train_rows,
            *(
                article(news_id, text, "triagem_llm", "0")
                for news_id, text in holdout.items()
            ),
        ]
    )
    rows = {row.pop("news_id"): row for row in desk.run(job)}
    assert (rows["one"]["predicted"], rows["other"]["predicted"]) == expected
    assert rows["null"] == rows["empty"] and rows["null"]["predicted"] is not None


def test_same_event_returns_probability_without_training_data_or_embeddings(desk):
    labels = [
        {"id_a": a, "id_b": b, "labelled_at": ago(days=1)}
        for a, b in ("ab", "ba", "aa", ("a", None), "az")
    ]
    desk.land(
        known_pairs=labels,
        published_news=[make_publication("a"), make_publication("b", "Beta")],
    )
    assert collect_by_key(
        desk.run(same_event.same_event_learned), "id_a", "id_b", "probability"
    ) == {"a": ("b", 0.5)}


def test_same_event_ranks_duplicates_first(large):
    assert compute_roc_auc(large.run(same_event.same_event_learned)) >= 0.9


def test_hashed_embeddings_are_closer_for_similar_headlines(sample):
    headlines = collect_by_key(sample.table("raw_news"), "news_id", "headline_original")
    rows = sample.run(embedding.embed_articles)
    vectors = {
        row["news_id"]: np.array(row["embedding"]) for row in rows if row["dimensions"]
    }
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1, atol=1e-5)
    sims = {
        (a, b): vectors[a] @ vectors[b] for a, b in itertools.combinations(vectors, 2)
    }
    match_sims = [
        sim
        for (a, b), sim in sims.items()
        if brute_force.headline_similarity(headlines[a], headlines[b]) >= 0.55
    ]
    assert np.mean(match_sims) > np.mean(list(sims.values())) + 0.25


def test_embeddings_distinguish_headlines_by_short_names(desk):
    desk.land(
        raw_news=[
            article("a", "JBS faz IPO no Brasil"),
            article("b", "Oi faz OPA no Brasil"),
        ]
    )
    assert (
        np.dot(
            *collect_by_key(
                desk.run(embedding.embed_articles), "news_id", "embedding"
            ).values()
        )
        < 0.62
    )


def test_rerun_embeds_only_articles_without_an_embedding(desk):
    def make_stub_embedder(vectors):
        return lambda texts: [vectors[text] for text in texts]

    desk.land(raw_news=[article("a", "Alfa"), article("b", "Beta")])
    first = desk.run(
        embedding.embed_articles,
        embedder=make_stub_embedder({"Alfa": make_embedding(5), "Beta": [1.0]}),
    )
    assert collect_by_key(first, "news_id", "embedding") == {
        "a": make_embedding(1),
        "b": None,
    }
    second = desk.run(
        embedding.embed_articles,
        embedder=make_stub_embedder(
            {"Alfa": make_embedding(-1), "Beta": make_embedding(0, 2)}
        ),
    )
    assert collect_by_key(second, "news_id", "embedding") == {
        "a": make_embedding(1),
        "b": make_embedding(0, 1),
    }
