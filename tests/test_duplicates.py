"""Tests for duplicate detection: boundary cases, and approximate search against exact results."""

import numpy as np
import pytest

from newsloom.operators import rules
from tests import brute_force
from tests.support import read_rows

HEADLINE = "Alfa pede recuperação judicial"


def load_unit_vectors(tables_dir, table):
    vectors = {
        row["news_id"]: brute_force.usable(row["embedding"])
        for row in read_rows(tables_dir, table)
    }
    ids = sorted(news_id for news_id, vector in vectors.items() if vector is not None)
    return ids, np.array(
        [vectors[news_id] / np.linalg.norm(vectors[news_id]) for news_id in ids]
    )


def test_rule_adjudication_matches_short_names_and_ignores_shared_first_words(spark):
    cases = {
        ("Oi pede falência", "Justiça decreta falência da Oi"): True,
        ("XP anuncia fusão com a B3", "Fusão une B3 e XP"): True,
        (
            "Justiça decreta falência da Tarvo",
            "Justiça decreta falência da Quilme",
        ): False,
        (
            "Credores pedem falência da Tarvo no Brasil",
            "Credores pedem falência da Quilme no Brasil",
        ): False,
    }
    schema = "headline_original string, cand_headline string, summary_original string, cand_summary string"
    verdicts = rules.adjudicate(
        spark.createDataFrame([(*pair, None, None) for pair in cases], schema)
    ).collect()
    assert {
        (row.headline_original, row.cand_headline): row.same_event for row in verdicts
    } == cases
