"""Tests for the quality model: held-out accuracy, attention weights and gradients."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.llm import corpus, jobs, quality
from newsloom.llm.attention import Bags, GatedAttention
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import collect_by_key, read_rows, rows_of, get_sample_dir


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = GatedAttention.untrained(features=3, vocabulary=5)
    for values in model.weights.values():
        values += rng.normal(0, 0.3, values.shape)
    bags = Bags(
        rng.random((6, 3)),
        rng.integers(5, size=12),
        np.array([2, 0, 4, 1, 3, 2]),
        np.array([3, 1, 2]),
    )
    labels = np.array([1, 0, 0])

    def loss():
        return -np.log(np.abs(1 - labels - model.forward(bags).scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_before = loss()
        model.weights[name] += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_scores_match_reference_gated_attention():
    rng = np.random.default_rng(1)
    model = GatedAttention.untrained(features=3, vocabulary=5)
    weights = {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in model.weights.items()
    }
    texts = [
        [(rng.random(3), rng.integers(5, size=size)) for size in sizes]
        for sizes in ([2, 0, 4], [1], [3, 2])
    ]

    def reference_score(passages):
        total, pooled = 0, 0
        for features, words in passages:
            mean_embedding = weights["words"][:, words].sum(axis=1) / max(len(words), 1)
            encoded = np.tanh(
                np.append(features, mean_embedding) @ weights["encoder"]
                + weights["encoder_bias"]
            )
            gated = np.tanh(encoded @ weights["signal"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention = np.exp(gated @ weights["focus"])
            total = total + attention
            pooled = pooled + attention * encoded
        return 1 / (
            1 + np.exp(-(pooled / total) @ weights["head"] - weights["head_bias"][0])
        )

    features, words = zip(*(passage for passages in texts for passage in passages))
    sizes = (np.array(list(map(len, parts))) for parts in (words, texts))
    scores = (
        GatedAttention(weights)
        .forward(Bags(np.array(features), np.concatenate(words), *sizes))
        .scores
    )
    assert scores == pytest.approx(list(map(reference_score, texts)))


def test_key_passage_tie_resolves_to_first_passage(spark):
    docs = documents(spark, {1: " ".join([prose(1, quality.PASSAGE_WORDS)] * 3)})
    row = quality.score_quality(
        docs, GatedAttention.untrained(quality.NUM_FEATURES, quality.VOCABULARY)
    ).first()
    assert (row.passages, row.key_passage) == (3, 0)


def test_sample_scores_are_accurate_without_label_leakage(spark, tmp_path):
    labels = read_rows(get_sample_dir(), "labels")
    rows = collect_by_key(jobs.quality_scores(spark, get_sample_dir()), "doc_id")
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    correct = [
        rows[row["doc_id"]]["predicted"] == row["quality"]
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert np.mean(correct) >= 0.95

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    docs = [
        row | {"lang": None, "source": None}
        for row in reversed(read_rows(get_sample_dir(), "documents"))
    ]
    for name, table in {"labels": flipped_labels, "documents": docs}.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")
    assert collect_by_key(jobs.quality_scores(spark, str(tmp_path)), "doc_id") == rows


def test_attention_identifies_spam_passage(spark):
    rng = random.Random(0)
    texts = {}
    spam_index_by_doc = {}
    for doc_id in range(400):
        passages = [
            prose(doc_id * 10 + i, quality.PASSAGE_WORDS).split() for i in range(8)
        ]
        if doc_id % 2:
            spam_index_by_doc[doc_id] = rng.randrange(8)
            passages[spam_index_by_doc[doc_id]][::4] = ["casino"] * (
                quality.PASSAGE_WORDS // 4
            )
        texts[doc_id] = " ".join(sum(passages, []))
    docs = documents(spark, texts)
    labels = spark.range(300).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    rows = rows_of(
        quality.score_quality(
            docs.filter("doc_id >= 300"), quality.fit_quality_model(docs, labels)
        )
    )
    assert (
        np.mean(
            [
                (row["score"] < 0.5) == (row["doc_id"] in spam_index_by_doc)
                for row in rows
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                row["key_passage"] == spam_index_by_doc[row["doc_id"]]
                for row in rows
                if row["doc_id"] in spam_index_by_doc
            ]
        )
        >= 0.95
    )


def test_bounded_sample_respects_row_and_size_limits(spark):
    df = spark.range(5000).selectExpr("if(id < 2000, 0, id) AS id")
    assert 50 < corpus.bounded_sample(df, 100).count() <= 100
    assert (
        20_000
        < corpus.bounded_sample(df, 100, col("id"), 30_000).agg(F.sum("id")).first()[0]
        <= 30_000
    )


def test_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, prose(0, 64_000)),
        (4, "x !!"),
        (4, "x !!"),
        (None, "x !!"),
    ]
    docs = with_colliding_columns(documents(spark, texts))
    labels = spark.createDataFrame(
        [(1, None), (2, 1), (4, 0), (4, 0), (None, 1), (9, 1)],
        "doc_id long, quality int",
    )
    rows = rows_of(
        quality.score_quality(
            docs, quality.fit_quality_model(docs, with_colliding_columns(labels))
        )
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert sorted(row["passages"] for row in rows) == [1, 1, 1, 1, 1, 1000]
    assert (
        scores[1] == scores[2]
        and scores[4] == scores[None]
        and all(0 <= score <= 1 for score in scores.values())
    )
    untrained_model = quality.fit_quality_model(docs, labels.limit(0))
    assert {
        row["score"] for row in rows_of(quality.score_quality(docs, untrained_model))
    } == {0.5}
