"""Tests for each pipeline stage in isolation, on synthetic edge-case rows that no upstream stage has cleaned."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from newsloom.llm.corpus import stored
from tests.llm.support import prose, with_colliding_columns
from tests.support import rows_of

STAGES = dict(corpus_pipeline.STAGES)
DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SAMPLE_TEXT = prose(99, 20)
ROWS = [
    (None, prose(0), "xx", "one", 0),
    (1, None, None, None, None),
    (2, "", "", "", 0),
    *[(3, f"{prose(3)} {' '.join(SAMPLE_TEXT.split()[:8])}", "xx", "one", 0)] * 9,
    (4, prose(4), "xx", None, None),
    (5, prose(4), None, "two", 0),
    (6, f"{prose(6, 60_000)} {SAMPLE_TEXT}", "xx", "one", 0),
]
EXPECTED_IDS_BY_STAGE = {
    "language_id": [None, *[3] * 9, 4, 5, 6],
    "exact_dedup": [None, 1, 3, 4, 6],
    "simhash_near_dedup": [None, 1, 3, 4, 6],
    "decontamination": [None, 1, 2, *[3] * 9, 4, 5],
}


@pytest.fixture
def docs(spark, tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [SAMPLE_TEXT, None]}),
        tmp_path / "benchmark.parquet",
    )
    return with_colliding_columns(spark.createDataFrame(ROWS, DOCS_SCHEMA))


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_filter_stage_returns_retained_rows_unchanged(spark, tmp_path, docs, name):
    filtered_df = stored(STAGES[name](spark, docs, str(tmp_path)))
    output_rows = rows_of(filtered_df)
    input_rows = rows_of(docs)
    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        EXPECTED_IDS_BY_STAGE[name]
    )
    assert filtered_df.columns == docs.columns and all(
        row in input_rows for row in output_rows
    )


def test_packing_includes_every_row(spark, tmp_path, docs):
    pieces = rows_of(stored(STAGES["best_fit_packing"](spark, docs, str(tmp_path))))
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == Counter(
        row[0] for row in ROWS
    )
    assert [row["length"] for row in pieces if row["doc_id"] in (1, 2)] == [1, 1]
