"""Tests for language identification: held-out accuracy and each signal in isolation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from newsloom.llm import jobs, language
from tests.llm.support import (
    documents,
    collect_id_text_pairs,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, read_rows, rows_of, get_sample_dir

# Two synthetic languages that share only this word.
SHARED_WORD = "taxi"
SYLLABLES = {"de": "sch ung ber keit".split(), "fr": "eau oul ien quel".split()}
LANGUAGE_TAGS = ["de", "fr", "it", None]


def written(lang, seed=0):
    return prose(seed, 30, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{written(lang, seed)} {SHARED_WORD}", lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [("x", None), (None, "de")]
    return language.fit_text_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def run_language_id(spark, model, rows):
    df = spark.createDataFrame(rows, "name string, text string, url string, tag string")
    return collect_by_key(
        language.identify_languages(df, model, col("name"), col("url"), col("tag")),
        "key",
    )


def test_accuracy_on_held_out_documents(spark):
    docs_df = spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    model = language.fit_text_model(docs_df.filter("doc_id < 500"))
    rows = rows_of(
        language.identify_languages(
            docs_df.filter("doc_id >= 500"), model, col("lang"), col("source")
        )
    )
    assert (
        np.mean([row["accepted"] and row["language"] == row["key"] for row in rows])
        >= 0.99
    )


def test_identifies_sample_documents_and_pages(spark):
    sample_dir = get_sample_dir("sf0.001")
    rows = rows_of(jobs.corpus_languages(spark, sample_dir))
    pages = collect_by_key(read_rows(sample_dir, "pages"), "page_id", "html")
    docs = read_rows(sample_dir, "documents")
    assert len(rows) == len(pages) + len(docs)
    assert all(
        f'lang="{row["language"]}"' in pages[row["page_id"]]
        for row in rows
        if row["doc_id"] is None
    )


def test_each_signal_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    hosts = {
        "a.shop.com": "de",
        "b.shop.com": "fr",
        "www.journal.org": "fr",
        "blatt.org": "de",
        "x.rue.co.uk": "fr",
    }
    pages = [(n, host, lang) for host, lang in hosts.items() for n in range(30)]
    crawl_rows = [
        (f"{host}{n}", written(lang, n), f"https://{host}/{n}", lang)
        for n, host, lang in pages
    ]
    crawl_rows += [(f"rest{n}", written("de", n), None, None) for n in range(60)]
    ambiguous_cases = {
        "corpus": (None, None, "de"),
        "one host": ("http://a.shop.com/x", None, "de"),
        "its neighbour": ("HTTP://user@B.shop.com:80/x", None, "fr"),
        "domain": ("https://new.journal.org", None, "fr"),
        "domain under a registry": ("https://y.rue.co.uk", None, "fr"),
        "suffix": ("https://inconnu.fr/", None, "fr"),
        "declared": ("", "FR-ca", "fr"),
    }
    rows = [
        (name, SHARED_WORD, url, tag) for name, (url, tag, _) in ambiguous_cases.items()
    ]
    actual = run_language_id(
        spark,
        model,
        [*crawl_rows, *rows, ("clear", written("de"), "https://b.shop.com/", "fr")],
    )
    assert {name: actual[name]["language"] for name in ambiguous_cases} == {
        name: case[2] for name, case in ambiguous_cases.items()
    }
    assert actual["clear"]["language"] == "de"
    assert (
        actual["one host"]["confidence"]
        > actual["corpus"]["confidence"]
        == pytest.approx(4 / 7, abs=0.02)
    )


def test_posteriors_match_row_by_row_bayes_rule(spark, model):
    hosts = [
        "a.shop.com",
        "b.shop.com",
        "blatt.com",
        "x.rue.fr",
        "y.rue.fr",
        "pont.fr",
        None,
    ]
    rng = np.random.default_rng(0)
    texts = [
        SHARED_WORD,
        f"{SHARED_WORD} be",
        written("de"),
        written("fr"),
        written("fr", 1),
    ]
    rows = [
        (
            str(n),
            *(
                options[rng.integers(len(options))]
                for options in (texts, hosts, LANGUAGE_TAGS)
            ),
        )
        for n in range(80)
    ]
    likelihoods = model.likelihoods(pa.array(text for _, text, _, _ in rows))
    corpus_prior = (1 + likelihoods.sum(0)) / (3 + likelihoods.sum())
    tag_counts = 10 * (0.8 * np.eye(3) + 0.2 / 3) + [
        likelihoods[[row[3] == tag for row in rows]].sum(0) for tag in LANGUAGE_TAGS[:3]
    ]

    def sum_domain_likelihoods(host, depth):
        return likelihoods[
            [
                (row[2] or "").split(".")[-depth:] == host.split(".")[-depth:]
                for row in rows
            ]
        ].sum(0)

    actual = run_language_id(spark, model, rows)
    for (name, _, host, tag), likelihood in zip(rows, likelihoods):
        prior = (
            0.8 * np.eye(3)[1] + 0.2 * corpus_prior
            if host and host.endswith(".fr")
            else corpus_prior
        )
        levels = (
            [*(sum_domain_likelihoods(host, depth) for depth in (1, 2, 3)), likelihood]
            if host
            else []
        )
        for parent, child in zip(levels, levels[1:]):
            prior = (parent - child + 10 * prior) / (parent - child + 10 * prior).sum()
        scores = (
            likelihood
            * prior
            * (tag_counts[LANGUAGE_TAGS.index(tag)] / tag_counts.sum(0) if tag else 1)
        )
        assert actual[name]["language"] == model.languages[scores.argmax()]
        assert actual[name]["confidence"] == pytest.approx(
            scores.max() / scores.sum(), abs=1e-6
        )


def test_breaks_ties_alphabetically(spark):
    same_text_df = spark.createDataFrame(
        [(written("de"), lang) for lang in ("nn", "nb")], "text string, lang string"
    )
    actual = run_language_id(
        spark,
        language.fit_text_model(same_text_df),
        [("tied", written("de"), None, None)],
    )
    assert (actual["tied"]["language"], actual["tied"]["confidence"]) == ("nb", 0.5)


def test_extracts_declared_language(spark):
    cases = {
        "<HTML data-lang=x LANG=pt-BR>": "pt",
        "<html xml:lang='de'>": "de",
        '<html><meta content="fr" http-equiv="Content-Language">': "fr",
        '<html lang=""><p lang="es">': None,
        None: None,
    }
    pages_df = spark.createDataFrame([(page,) for page in cases], "html string")
    assert (
        collect_by_key(
            pages_df.withColumn("tag", language.extract_declared_language(col("html"))),
            "html",
            "tag",
        )
        == cases
    )


def test_handles_edge_case_rows(spark, model):
    known_rows = [
        (1, written("de") * 5000),
        (2, written("fr")),
        (2, written("fr")),
        (None, written("de")),
    ]
    unknown_rows = [
        (3, None),
        (4, ""),
        (5, "12 + 3 ?"),
        (6, "Это совсем другой язык"),
        (None, ""),
    ]
    docs_df = with_colliding_columns(documents(spark, known_rows + unknown_rows))
    filtered_df = language.filter_by_language(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_id_text_pairs(filtered_df) == known_rows
    )
    assert (
        collect_id_text_pairs(
            language.filter_by_language(docs_df, model, languages=["fr"])
        )
        == known_rows[1:3]
    )
