"""Tests for prefix token counts, checked against encoding each prefix separately."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from newsloom.llm import jobs, token_counts
from newsloom.llm.tokenization import read_tokenizer_file
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import collect_by_key, read_rows, rows_of, get_sample_dir

FRAGMENTS = [
    *"aetnsIé ▁\t\r\n\x00.=-1📉🧭漢�",
    "tion",
    "the",
    " " * 9,
    "====",
    "<s>",
    "</s>",
    "<unk>",
    "<0x0A>",
]


@pytest.fixture(scope="module")
def count():
    processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(jobs.COUNTING_TOKENIZER)
    )
    return lambda text: len(processor.encode(text))


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(read_tokenizer_file(jobs.COUNTING_TOKENIZER))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_prefix_counts_match_encoding_each_prefix(counter, count, texts):
    expected = [
        [count(text[:length]) for length in range(len(text) + 1)] for text in texts
    ]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_counts_are_correct_when_cache_overflows(counter, count, monkeypatch):
    monkeypatch.setattr("newsloom.llm.texts.MEMO_BYTES", 1000)
    assert counter(pa.array([prose(0, 2000)]))[0].as_py()[-1] == count(prose(0, 2000))


def test_sample_token_counts_match_tokenizer(spark, count):
    texts = collect_by_key(read_rows(get_sample_dir(), "documents"), "doc_id", "text")
    expected = {
        doc_id: (len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(
            jobs.token_counts(spark, get_sample_dir()),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_job_computes_truncation_offsets_in_single_pass(spark, count, tmp_path, capsys):
    text = prose(0, 5000)
    documents(spark, {1: None, 2: "Short 🧭", 3: text}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    counts_df = jobs.token_counts(spark, str(tmp_path))
    offsets = collect_by_key(counts_df, "doc_id", "fitting_chars")
    assert (offsets[1], offsets[2]) == (0, 7)
    assert (
        count(text[: offsets[3]])
        <= 4096
        < min(count(text[: offsets[3] + extra_chars]) for extra_chars in range(1, 40))
    )
    counts_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("prefix_counts(") == 1


def test_token_budget_queries_work_on_persisted_counts(spark, count, tmp_path):
    text = "The international understanding of 🧭 counts"
    counts_df = token_counts.with_prefix_counts(
        documents(spark, {1: text}), jobs.COUNTING_TOKENIZER
    )
    counts_df.write.parquet(str(tmp_path / "counts"))
    budgets = range(-1, count(text) + 2)
    lengths = (-3, 0, 9, 500)
    columns = [
        *map(token_counts.truncated, budgets),
        *map(token_counts.tokens_of_prefix, lengths),
    ]
    prefixes = [text[:length] for length in range(len(text) + 1)]
    longest_prefixes = [
        max((prefix for prefix in prefixes if count(prefix) <= budget), default=None)
        for budget in budgets
    ]
    actual = spark.read.parquet(str(tmp_path / "counts")).select(columns).first()
    assert list(actual) == [*longest_prefixes, 0, 0, count(text[:9]), count(text)]


def test_handles_edge_case_rows(spark, count):
    texts = [
        (1, None),
        (2, ""),
        (3, prose(0, 200_000)),
        (4, "a" * 100_001),
        (5, " "),
        (5, " "),
        (None, "x"),
    ]
    counts_df = token_counts.with_prefix_counts(
        with_colliding_columns(documents(spark, texts)), jobs.COUNTING_TOKENIZER
    )
    rows = rows_of(
        counts_df.select("text", token_counts.total_tokens().alias("tokens"))
    )
    assert len(rows) == len(texts) and all(
        row["tokens"] == count(row["text"] or "") for row in rows
    )
