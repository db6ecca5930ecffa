"""Tests for winnowing-based line deduplication against a brute-force reference that extends every matching pair."""

import itertools
import random

import pytest

from newsloom.llm import jobs
from newsloom.llm.line_dedup import WinnowingRule, drop_repeated_runs
from tests.llm.support import (
    documents,
    collect_id_text_pairs,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, read_rows, get_sample_dir


def remove_repeated_runs(texts, rule):
    """Compare each line with every earlier one and remove duplicate runs that meet the line or word threshold."""
    lines = {
        doc_id: [
            (n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()
        ]
        for doc_id, text in texts
    }
    occurrences = sorted(
        (line, doc_id, pos)
        for doc_id in lines
        for pos, (_, line) in enumerate(lines[doc_id])
    )
    deleted = set()
    line_counts = {doc_id: text.count("\n") + 1 for doc_id, text in texts}
    for _, group in itertools.groupby(
        occurrences, key=lambda occurrence: occurrence[0]
    ):
        for (_, source_id, source_pos), (_, doc_id, pos) in itertools.combinations(
            group, 2
        ):
            line_pairs = zip(lines[source_id][source_pos:], lines[doc_id][pos:])
            run = [
                entry
                for _, entry in itertools.takewhile(
                    lambda pair: pair[0][1] == pair[1][1], line_pairs
                )
            ]
            if (
                len(run) >= rule.min_lines
                or sum(len(line.split()) for _, line in run) >= rule.min_words
            ):
                next_line_nos = [
                    line_no for line_no, _ in lines[doc_id][pos + len(run) :]
                ] or [line_counts[doc_id]]
                deleted.update(
                    (doc_id, line_no) for line_no in range(run[0][0], next_line_nos[0])
                )
    return {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in deleted
        )
        for doc_id, text in texts
    }


@pytest.mark.parametrize(
    "rule", [WinnowingRule(), WinnowingRule(1, 50), WinnowingRule(5, 40)], ids=str
)
def test_matches_reference_on_random_documents(spark, rule):
    rng = random.Random(0)
    line_pool = [
        "",
        " ",
        *(
            prose(seed, num_words)
            for seed, num_words in enumerate([1, 1, 2, 3, 5, 20, 30, 49, 50])
        ),
    ]
    lines = [
        [rng.choice([*line_pool, str(rng.random())]) for _ in range(rng.randrange(25))]
        for _ in range(80)
    ]
    texts = [
        (doc_id, "\n".join(doc_lines + lines[doc_id // 2][3:12] * (doc_id % 3 == 0)))
        for doc_id, doc_lines in enumerate(lines)
    ]
    assert collect_by_key(
        drop_repeated_runs(documents(spark, texts), rule), "doc_id", "text"
    ) == remove_repeated_runs(texts, rule)


def test_matches_reference_on_sample_documents(spark):
    texts = [
        (row["doc_id"], row["text"]) for row in read_rows(get_sample_dir(), "documents")
    ]
    expected = remove_repeated_runs(texts, WinnowingRule())
    assert (
        collect_by_key(
            jobs.texts_without_repeats(spark, get_sample_dir()), "doc_id", "text"
        )
        == expected
        != dict(texts)
    )


def test_keeps_distinct_lines_on_hash_collision(spark):
    class ConstantHashRule(WinnowingRule):
        def outline(self, text):
            lines = WinnowingRule.outline(self, text)
            lines["hash"] = 0
            return lines

    texts = {1: prose(1), 2: prose(2), 3: "a\nb\nc", 4: "d\ne\nf", 5: prose(1)}
    assert collect_by_key(
        drop_repeated_runs(documents(spark, texts), ConstantHashRule()),
        "doc_id",
        "text",
    ) == texts | {5: ""}


def test_winnowing_has_expected_fingerprint_density():
    rule = WinnowingRule(min_lines=9)
    outline = rule.outline("\n".join(map(str, range(5000))).encode())
    assert len({position for position, _, _ in rule.windows(outline)}) == pytest.approx(
        5000 * 2 / 10, rel=0.1
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(20_000)))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc\nd"),
        (3, "a\nb\nc\nd"),
        (4, "a\nb\nx\n\n\n\n"),
        (5, long_text),
    ]
    rows_with_duplicates = [
        (6, "new\n a\r\n\nb\nc\nd\nend"),
        (7, long_text + "\nend"),
        (8, "z\n" * 9000 + "z"),
        (None, "b\nc\nd"),
    ]
    deduped_df = drop_repeated_runs(
        with_colliding_columns(documents(spark, unchanged_rows + rows_with_duplicates))
    )
    assert collect_id_text_pairs(deduped_df) == [
        *unchanged_rows,
        (6, "new\nend"),
        (7, "end"),
        (8, "z"),
        (None, ""),
    ]
    row = collect_by_key(deduped_df.filter("doc_id = 6"), "doc_id")[6]
    assert (row["removed_runs"], row["lines"], row["identity"]) == (
        [{"first": 1, "last": 5}],
        "caller's",
        "caller's",
    )
