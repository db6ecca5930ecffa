"""End-to-end pipeline tests on known bad records, plus empty-input tests for every job."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from newsloom.llm import jobs
from newsloom.llm.__main__ import main
from tests.llm.support import COLLIDING_COLUMN_NAMES, prose
from tests.support import rows_of, get_sample_dir


def test_pipeline_removes_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_docs = {doc_id: prose(doc_id, 3000) for doc_id in range(20)}
    benchmark_text = prose(99, 20)
    bad_docs = {
        20: None,
        21: "",
        22: "Это совсем другой язык",
        23: clean_docs[1].replace(" ", "", 5),
        24: clean_docs[2].upper() + " end",
        25: f"{prose(25)} {benchmark_text} {prose(26)}",
    }
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, "caller's") | {
        "source": "one",
        "n_chars": 0,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx", **extra_columns}
        for doc_id, text in clean_docs.items()
    ]
    rows += [
        {"doc_id": doc_id, "text": text, "lang": None, **extra_columns}
        for doc_id, text in bad_docs.items()
    ]
    rows += [rows[3], {"doc_id": 30, "text": prose(30)}]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    pieces = rows_of(corpus_pipeline.run(spark, str(tmp_path)))
    assert sorted(row["doc_id"] for row in pieces if row["piece"] == 0) == [
        *clean_docs,
        30,
    ]
    assert all(
        len(row["ids"]) == 4 * row["length"] and row["offset"] + row["length"] <= 4096
        for row in pieces
    )


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_returns_empty_result_for_empty_tables(spark, tmp_path, job):
    for name in (
        "documents",
        "pages",
        "labels",
        "benchmark",
        "conversations",
        "embeddings",
    ):
        pq.write_table(
            pq.read_schema(f"{get_sample_dir()}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert rows_of(job(spark, str(tmp_path))) == []


def test_runs_job_from_cli(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "token_counts",
            "--tables",
            get_sample_dir(),
            "--output",
            str(tmp_path / "out"),
        ],
    )
    main()
    assert (
        len(pq.read_table(tmp_path / "out"))
        == pq.read_metadata(f"{get_sample_dir()}/documents.parquet").num_rows
    )
