"""Edge-case tests for column expressions. All input text, including malformed text, is synthetic."""

import math
import unicodedata
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from newsloom.functions import markup, strict_json, text, times, vectors
from tests import brute_force
from tests.support import rows_of


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(expression, values, value_type=None):
        table = pa.table(
            {
                "n": range(len(values)),
                "x": pa.array(list(values), value_type or pa.string()),
            }
        )
        df = spark.createDataFrame(table)
        if value_type is None:
            df = df.withColumn("parsed", strict_json.parse_object("x"))
        rows = rows_of(df.select("n", expression.alias("y")))
        return [row["y"] for row in sorted(rows, key=lambda row: row["n"])]

    return run


@pytest.fixture(scope="module")
def check(evaluate):
    def run(expression, cases, value_type=None):
        assert dict(zip(cases, evaluate(expression, cases, value_type))) == cases

    return run


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_terms_match_whole_words_ignoring_case_and_accents(check):
    cases = {
        "Pede RECUPERAÇÃO\u00a0—\njudicial": ["recuperação judicial"],
        unicodedata.normalize("NFD", "a falência, o FILME"): ["filme", "falencia"],
        "filmes, filme2 e microfilme": [],
        "recuperação não judicial": [],
        "o_filme📉": ["filme"],
        "empresa brasileira": ["brasil*"],
        "petrobrasil": [],
        "": [],
        None: [],
    }
    check(
        text.find_matching_terms(
            ["filme", "recuperação judicial", "falencia", "brasil*"], "x"
        ),
        cases,
    )


def test_phrase_does_not_match_across_columns(check):
    check(
        text.find_matching_terms(["joint venture"], "x", lit("venture")),
        {"joint": [], None: []},
    )


def test_empty_term_list_matches_nothing(check):
    check(text.find_matching_terms([], "x"), {"filme": []})


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ("word", "two words", 4 / 11),
        ("Alfa compra Beta", "BETA, compra Alfa!", 1),
        ("falência", "falencia", 6 / 12),
        ("Alfa pede recuperação judicial", "Beta pede recuperação judicial", 26 / 36),
        ("!!", "??", 0),
        (None, "Alfa", 0),
    ],
)
def test_headline_similarity(check, a, b, expected):
    check(text.jaccard(text.trigrams("x"), text.trigrams(lit(b))), {a: expected})


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text("aãÇé1²ß𝒜中\u0301📉 -\n", max_size=12), min_size=20, max_size=40)
)
def test_trigrams_match_reference_implementation(evaluate, headlines):
    assert list(map(set, evaluate(text.trigrams("x"), headlines))) == list(
        map(brute_force.trigrams, headlines)
    )


def test_sentence_extraction_and_truncation(check):
    check(
        text.extract_first_sentence("x"),
        {"R$ 1.5 mi. Fim.": "R$ 1.5 mi.", "A?\nB": "A?", "A.\tB": "A.\tB", "": ""},
    )
    cases = {
        "Um. Dois. Tres.": "Um. Dois.",
        "Um. Dois e. X": "Um.",
        "Um. Doiss. X": "Um. Doiss.",
        "Um. Dois e": "Um. Dois e",
        "📉" * 12: "📉" * 10,
        None: None,
    }
    check(text.truncate_to_sentences("x", 10), cases)


def test_feed_date_parsing(check):
    cases = {
        "Fri, 28 Mar 2025 03:41:55 GMT": utc(2025, 3, 28, 3, 41, 55),
        "Sáb, 1 Mar 2025 23:00:00 -0300": utc(2025, 3, 2, 2),
        "01 Dec 2024 00:00:00 +0530": utc(2024, 11, 30, 18, 30),
        "2025-03-28T03:41:55.250Z": utc(2025, 3, 28, 3, 41, 55, 250000),
        "2025-03-28T03:41-03:00": utc(2025, 3, 28, 6, 41),
    }
    invalid_dates = [
        "30 Feb 2025 10:00:00 GMT",
        "28 Fev 2025 10:00:00 GMT",
        "28 Mar 25 10:00:00 GMT",
        "28 Mar 2025 10:00 GMT",
        "28 Mar 2025 25:00:00 GMT",
        "2025-02-30T10:00:00Z",
        "2025-03-28T03:41:55",
        "2025-03-28",
        "ontem",
        "",
        None,
    ]
    check(
        coalesce(times.parse_rfc_822("x"), times.parse_iso_8601("x")),
        cases | dict.fromkeys(invalid_dates),
    )


def test_publishing_slots_use_local_calendar(check):
    boundaries = [
        utc(2025, 3, day, 10) + timedelta(microseconds=step)
        for day in range(6, 14)
        for step in (-1, 0, 1)
    ]
    dst_times = [utc(2018, 2, 16, 9) + timedelta(hours=7 * step) for step in range(14)]
    cases = {
        ts: brute_force.get_publishing_slot(ts)
        for ts in [*boundaries, *dst_times, utc(1969, 12, 26, 12)]
    }
    assert cases[utc(2025, 3, 7, 10, 0, 0, 1)] == utc(2025, 3, 10, 10)
    check(
        times.publishing_slot("x", "America/Sao_Paulo", 7),
        cases,
        pa.timestamp("us", "UTC"),
    )


def test_parse_object_accepts_only_a_single_valid_json_object(check):
    valid = ['{"a": true}', ' \n{"a": true}\n', "{}", '{"a": {"b": [1, null]}}']
    invalid = [
        '```json\n{"a": true}\n```',
        '[{"a": true}]',
        '{"a": true} Espero ter ajudado.',
        '{"a": true},{"a": false}',
        '{"a": true}]',
        "{'a': true}",
        '{"a": true,}',
        '{"a": NaN}',
        '{"a": "linha\nquebrada"}',
        '{"a"',
        '"{}"',
        "null",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(strict_json.parse_object("x").isNotNull(), cases)


def test_json_types_are_not_coerced(check):
    null_cases = dict.fromkeys(
        [
            '{"a": true}',
            '{"a": "true"}',
            '{"a": 1}',
            '{"a": "1"}',
            '{"a": null}',
            '{"A": 1}',
        ]
    )
    check(strict_json.get_boolean("parsed", "a"), null_cases | {'{"a": true}': True})
    check(
        strict_json.string("parsed", "a"),
        null_cases | {'{"a": "true"}': "true", '{"a": "1"}': "1"},
    )
    number_cases = {
        '{"a": 1}': 1,
        '{"a": 8.5e1}': 85,
        '{"a": 0.125}': Decimal("0.125"),
        '{"a": 1e999}': None,
    }
    check(strict_json.number("parsed", "a"), null_cases | number_cases)


def test_json_strings_preserve_unicode(check):
    cases = {
        '{"a": "ação 📉"}': "ação 📉",
        r'{"a": "\u00e7\n\ud83d\udcc9"}': "ç\n📉",
        '{"a": ""}': "",
    }
    check(strict_json.string("parsed", "a"), cases)


def test_vector_validation(check):
    invalid = [
        (0, 0),
        (-0.0, 0),
        (1,),
        (1, 2, 3),
        (),
        (1, None),
        (1, math.nan),
        (1, math.inf),
        (-math.inf, 1),
        None,
    ]
    cases = dict.fromkeys(invalid, False) | dict.fromkeys(
        [(0, -1), (1e-45, 0), (3e38, 3e38)], True
    )
    check(vectors.is_valid_vector("x", 2), cases, pa.list_(pa.float32()))


def test_vector_parsing(check):
    malformed = [
        "[1,2",
        "1,2",
        "[1]",
        "[1,]",
        "[1,NaN]",
        "[1,1e99]",
        "[1,2f]",
        "[1 2,3]",
        "[1,-]",
        "[[1,2]]",
        "[]",
        "",
    ]
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(
        ["[0,0]", "[ -0.5, 1e-3 ]"], True
    )
    check(vectors.is_finite(vectors.parse_vector("x"), 2), cases)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(max_size=20), min_size=20, max_size=40))
def test_front_matter_round_trips_arbitrary_text(evaluate, generated):
    values = [
        *generated,
        None,
        "null",
        'a: "b"\n---\n# c',
        "\\",
        "\x7f\x85\u2028 \ufeff📉\x9f📉",
    ]
    for value, block in zip(
        values, evaluate(markup.build_front_matter({"headline": col("x")}), values)
    ):
        assert (
            block.startswith("---\n")
            and block.endswith("\n---\n")
            and len(block.splitlines()) == 3
        )
        assert yaml.safe_load(block[:-4]) == {"headline": value}


def test_slugify(check):
    cases = {
        "  Ação & Cia": "acao-cia",
        "Pão d'Água compra": "pao-d-agua-c",
        "中文": "",
        None: "",
    }
    check(markup.slugify("x", 12), cases)
