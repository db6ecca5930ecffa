"""Tests for language filtering with noisy or missing labels. All texts are synthetic."""

from newsloom.llm.language import UNKNOWN_LANGUAGE, fit_text_model, filter_by_language
from tests.llm.support import collect_id_text_pairs, prose


def make_labelled_docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_normalizes_tag_variants_to_one_language(spark):
    tags = ["pt", "PT", "pt-BR", " pt_PT"]
    docs_df = make_labelled_docs(
        spark,
        [
            (doc_id, prose(doc_id // len(tags)), tags[doc_id % len(tags)])
            for doc_id in range(40)
        ],
    )
    model = fit_text_model(docs_df)
    assert filter_by_language(docs_df, model).count() == 40
    assert model.languages == ("pt", UNKNOWN_LANGUAGE)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows_with_letters = [(1, prose(1)), (2, "Это совсем другой язык")]
    docs_df = make_labelled_docs(
        spark,
        [
            (*row, None)
            for row in [*rows_with_letters, (3, None), (4, ""), (5, "12 - 3")]
        ],
    )
    model = fit_text_model(docs_df)
    assert (
        collect_id_text_pairs(filter_by_language(docs_df, model)) == rows_with_letters
    )
    assert filter_by_language(docs_df, model, languages=["pt"]).isEmpty()


def test_ignores_rare_labels_unless_listed_as_known(spark):
    noise_rows = [
        (
            doc_id,
            "qzx jjkw vvbn xkcd zzqq wwrt",
            "zz" if doc_id == 20 else f"tag{doc_id}",
        )
        for doc_id in range(20, 320)
    ]
    docs_df = make_labelled_docs(
        spark, [*((doc_id, prose(doc_id), "pt") for doc_id in range(20)), *noise_rows]
    )
    model = fit_text_model(docs_df)
    assert (
        model.languages == ("pt", UNKNOWN_LANGUAGE)
        and filter_by_language(docs_df, model).count() == 20
    )
    assert fit_text_model(docs_df, known=["zz"]).languages == ("zz", UNKNOWN_LANGUAGE)
