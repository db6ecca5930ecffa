"""Compare tiled similarity joins with brute force on data with duplicates, transitive matches, ties and nulls."""

import itertools
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from newsloom.actions import BROADCAST_BYTES, Size
from newsloom.folders import materialize
from newsloom.functions import vectors as coding
from newsloom.functions.text import pad_words_for_trigrams
from newsloom.similarity import components, joins
from newsloom.similarity.matching import MatchRule
from newsloom.similarity.scores import CosineSimilarity, JaccardSimilarity
from newsloom.similarity.tiles import map_tiles
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key, rows_of

RULE = MatchRule(min_sim=0.8, min_trgm=0.55, dimensions=8, block_rows=25)
VOCABULARY = "alfa beta gama delta compra vende pede falência fusão emite dívida porto banco usina".split()


@pytest.fixture(autouse=True)
def narrow_strips(monkeypatch):
    """Make even small tiles span several strips. The patched value is serialized with the task code."""
    monkeypatch.setattr("newsloom.similarity.matching.STRIP_ROWS", 6)


@pytest.fixture(scope="module")
def rows():
    """Generate rows: a third duplicate one story, and the rest are low-dimensional enough to match transitively."""
    rng = np.random.default_rng(5)
    records = []
    for number in rng.permutation(150):
        is_duplicate = len(records) % 3 == 0
        vector = np.ones(8) if is_duplicate else rng.integers(-3, 4, 8).astype(float)
        headline = (
            "Mesma história"
            if is_duplicate
            else " ".join(rng.choice(VOCABULARY, rng.integers(0, 5)))
        )
        vector = None if len(records) % 11 == 0 else vector
        records.append(
            {
                "id": f"é{number}",
                "vector": vector,
                "headline": headline,
                "at": int(rng.integers(-9, 9)),
            }
        )
    return records


def frame(spark, rows):
    table = pa.table({column: [row[column] for row in rows] for column in rows[0]})
    df = spark.createDataFrame(table).withColumn(
        "title", pad_words_for_trigrams("headline")
    )
    return df.withColumn("vector", df.vector.cast("array<float>")).drop("headline")


def score_pair(a, b):
    sim = brute_force.cosine_similarity(a["vector"], b["vector"])
    return {
        "sim": sim,
        "trgm": brute_force.headline_similarity(a["headline"], b["headline"]),
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.float32,
        (6, 12),
        elements=st.floats(width=32, allow_nan=False, allow_infinity=False),
    )
)
def test_cosine_prefilter_keeps_pair_at_exact_threshold(values):
    cosines = CosineSimilarity(values)
    for (i, j), sim in np.ndenumerate(cosines.of_all(slice(None), slice(None))):
        if sim > 0:
            left, right, bound = cosines.screen(sim)
            assert left[i] @ right[j] >= bound


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("abcdeçã𝒜", min_size=1, max_size=9), max_size=30),
        min_size=2,
        max_size=5,
    )
)
def test_jaccard_prefilter_keeps_pair_at_exact_threshold(headlines):
    jaccards = JaccardSimilarity(["  " + "  ".join(words) + " " for words in headlines])
    for (i, j), trgm in np.ndenumerate(jaccards.of_all(slice(None), slice(None))):
        assert trgm == brute_force.headline_similarity(
            " ".join(headlines[i]), " ".join(headlines[j])
        )
        if trgm > 0:
            left, right, bound = jaccards.screen(trgm)
            assert left[i] @ right[j] >= bound


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_self_join_finds_each_pair_once(spark, rows, block_rows):
    expected = [
        {"id_a": a["id"], "id_b": b["id"], **score_pair(a, b)}
        for a, b in itertools.permutations(rows, 2)
        if a["id"] < b["id"] and brute_force.is_high_confidence_match(a, b)
    ]
    assert_same_rows(
        joins.find_unordered_pairs(
            frame(spark, rows), replace(RULE, block_rows=block_rows)
        ),
        expected,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("abcdeçã𝒜", min_size=1, max_size=9), max_size=30),
        min_size=2,
        max_size=5,
    )
)
def test_jaccard_counts_trigrams_missing_from_other_block(headlines):
    first, *others = ("  " + "  ".join(words) + " " for words in headlines)
    jaccards = JaccardSimilarity(others, JaccardSimilarity([first]))
    for i, (trgm,) in enumerate(jaccards.of_all(slice(None), slice(None))):
        assert trgm == brute_force.headline_similarity(
            " ".join(headlines[i + 1]), " ".join(headlines[0])
        )
        if trgm > 0:
            left, right, bound = jaccards.screen(trgm)
            assert left[i] @ right[0] >= bound


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.float32,
        (4, 40),
        elements=st.floats(width=32, allow_nan=False, allow_infinity=False),
    )
)
def test_cosine_error_is_bounded_by_quantization_errors(values):
    float_vectors = pa.array(list(values))
    assert np.array_equal(
        coding.as_matrix(coding.pack_vectors(float_vectors, 40), 40), values
    )
    quantized = coding.pack_vectors(float_vectors, 40, joins.QUANTIZATION_TOLERANCE)
    exact, approx = (
        CosineSimilarity(matrix).of_all(slice(None), slice(None))
        for matrix in (values, coding.as_matrix(quantized, 40))
    )
    errors = coding.quantization_errors(quantized, 40)
    assert np.array_equal(np.isnan(exact), np.isnan(approx))
    assert not (np.abs(exact - approx) > errors + errors[:, None]).any()


def test_quantization_compresses_typical_embedding_to_under_a_quarter():
    quantized = coding.pack_vectors(
        pa.array(list(np.random.default_rng(0).normal(size=(50, 1536)).astype("f4"))),
        1536,
        0.05,
    )
    assert (
        max(map(len, quantized.to_pylist())) < 1536
        and 0 < coding.quantization_errors(quantized, 1536).max() < 0.02
    )


def test_quantized_join_matches_brute_force_at_exact_threshold(spark):
    rng, records = np.random.default_rng(1), []
    for story in range(12):
        # Too many digits to quantize losslessly, but few enough for exact sums: the second vector's cosine is exactly 0.8.
        half = rng.integers(-999, 1000, 32).astype(float)
        variants = [
            np.r_[half, 0 * half],
            np.r_[4 * half, 3 * half],
            np.r_[4 * half, 3 * half + np.sign(half)],
            None,
        ]
        for n, vector in enumerate(variants):
            records.append(
                {
                    "id": f"{story}.{n}",
                    "vector": vector,
                    "headline": f"t{story}" * (n % 3 == 0),
                }
            )
    records += [
        {"id": f"copy {n}", "vector": records[0]["vector"] + n % 5, "headline": ""}
        for n in range(24)
    ]
    pairs = itertools.combinations(sorted(records, key=lambda row: row["id"]), 2)
    expected = [
        {"id_a": a["id"], "id_b": b["id"], **score_pair(a, b)}
        for a, b in pairs
        if brute_force.is_high_confidence_match(a, b)
    ]
    assert sum(pair["sim"] == 0.8 for pair in expected) >= 12
    assert_same_rows(
        joins.find_pairs_quantized(frame(spark, records), replace(RULE, dimensions=64)),
        expected,
    )


def test_mixed_exact_and_lossy_vectors_pair_once_without_materializing_uncertain_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    materialized_dfs = []
    base_vector = rng.integers(-20, 21, 64)
    # Every tenth vector stays integer-valued, so it is quantized losslessly.
    noises = (
        rng.integers(-3, 4, 64) + bool(n % 10) * rng.integers(64, size=64) / 64
        for n in range(75)
    )
    records = [
        {"id": f"{n:02}", "vector": base_vector + noise, "headline": ""}
        for n, noise in enumerate(noises)
    ]
    expected = [
        {"id_a": a["id"], "id_b": b["id"], **score_pair(a, b)}
        for a, b in itertools.combinations(records, 2)
    ]

    def materialize_and_capture(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(joins, "materialize", materialize_and_capture)
    assert_same_rows(
        joins.find_pairs_quantized(frame(spark, records), replace(RULE, dimensions=64)),
        expected,
    )
    assert materialized_dfs[0].filter("sim IS NOT NULL").count() == 8 * 7 // 2
    assert materialized_dfs[0].filter("sim IS NULL").count() <= 3 * len(records)


def is_tiled(df, capsys):
    df.explain()
    return "FlatMapGroupsInArrow" in capsys.readouterr().out


JOIN_STRATEGIES = {
    "one block": (BROADCAST_BYTES, 90),
    "several blocks": (BROADCAST_BYTES, 7),
    "tiled": (0, 25),
}


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_broadcast_and_tiled_joins_return_same_matches(
    spark, monkeypatch, capsys, rows, way
):
    left = rows[:100]
    right = [row | {"news_id": row["id"]} for row in rows[60:]]
    best_match_ids = {
        row["id"]: brute_force.find_best_match(row, right, sim_low=0.8)[1]
        for row in left
    }
    pairs = [
        (a, b)
        for a in left
        for b in right
        if brute_force.is_high_confidence_match(a, b)
    ]
    expected = [
        {"id": a["id"], "match_id": b["id"], **score_pair(a, b)} for a, b in pairs
    ]
    expected_best = [
        pair for pair in expected if best_match_ids[pair["id"]] == pair["match_id"]
    ]
    assert len(expected_best) == sum(
        match is not None for match in best_match_ids.values()
    )

    broadcast_bytes, block_rows = JOIN_STRATEGIES[way]
    monkeypatch.setattr("newsloom.actions.BROADCAST_BYTES", broadcast_bytes)
    targets = joins.MatchTargets(
        frame(spark, rows[60:]), Size(90, 0), replace(RULE, block_rows=block_rows)
    )
    for _ in range(2):
        assert_same_rows(targets.best_for(frame(spark, left)), expected_best)
    pairs_df = targets.pairs_for(
        frame(spark, left).selectExpr("*", "id AS carried"), "carried"
    )
    assert_same_rows(pairs_df, [pair | {"carried": pair["id"]} for pair in expected])
    assert is_tiled(pairs_df, capsys) == (way == "tiled")


@pytest.mark.parametrize(("noise", "tiled"), [(0, False), (1e-3, True)])
def test_broadcast_decision_uses_packed_vector_size(
    spark, monkeypatch, capsys, noise, tiled
):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (40, 512)) + noise * rng.normal(size=(40, 512))
    df = frame(
        spark,
        [
            {"id": str(n), "vector": vector, "headline": ""}
            for n, vector in enumerate(vectors)
        ],
    )
    monkeypatch.setattr("newsloom.actions.BROADCAST_BYTES", vectors.size)
    best_matches_df = joins.MatchTargets(
        df, Size(40, 0), replace(RULE, dimensions=512)
    ).best_for(df)
    assert collect_by_key(best_matches_df, "id", "match_id") == {
        str(n): str(n) for n in range(40)
    }
    assert is_tiled(best_matches_df, capsys) == tiled


def test_empty_targets_produce_no_matches(spark, rows):
    targets = joins.MatchTargets(frame(spark, rows).limit(0), Size(0, 0), RULE)
    assert (
        targets.best_for(frame(spark, rows)).isEmpty()
        and targets.pairs_for(frame(spark, rows)).isEmpty()
    )


@pytest.mark.parametrize("max_ticks", [100_000, 30])
def test_band_join_covers_each_pair_in_window_once_without_empty_tiles(
    spark, monkeypatch, max_ticks
):
    def count_pairs_in_window(tile):
        yield {"rows": [len(tile.ids)], "pairs": [int((tile.last - tile.first).sum())]}

    monkeypatch.setattr("newsloom.similarity.bands.MAX_TICKS", max_ticks)
    left, right = np.random.default_rng(2).integers(-2000, 2000, (2, 600))
    left[:200], right[:100] = 640, 0
    input_dfs = (
        spark.createDataFrame(pa.table({"id": list(map(str, range(600))), "at": at}))
        for at in (left, right)
    )
    rule = MatchRule(window=timedelta(microseconds=640), block_rows=80)
    tiles = rows_of(
        map_tiles(*input_dfs, rule, count_pairs_in_window, "rows long, pairs long")
    )
    time_diffs = left[:, None] - right
    assert (
        sum(tile["pairs"] for tile in tiles)
        == ((0 <= time_diffs) & (time_diffs <= 640)).sum()
    )
    assert max(tile["rows"] for tile in tiles) < 200
    assert max_ticks == 30 or all(tile["pairs"] for tile in tiles)


def test_window_is_inclusive_and_breaks_timestamp_ties_by_id(spark, rows):
    rule = replace(RULE, window=timedelta(microseconds=4), earlier_only=True)
    expected = [
        {"id": a["id"], "match_id": b["id"]}
        for a, b in itertools.permutations(rows, 2)
        if (b["at"], b["id"]) < (a["at"], a["id"])
        and a["at"] - b["at"] <= 4
        and brute_force.is_high_confidence_match(a, b)
    ]
    assert_same_rows(
        joins.find_matching_pairs(frame(spark, rows), frame(spark, rows), rule),
        expected,
    )


def test_best_matches_merge_across_tiles_and_break_ties_by_id(spark, rows):
    left, right = rows[:100], rows[60:]
    expected = []
    for a in left:
        matches = [
            b
            for b in right
            if a is not b and brute_force.is_high_confidence_match(a, b)
        ]
        matches.sort(
            key=lambda b, a=a: (
                -round(max(brute_force.compute_similarities(a, b)), 9),
                b["id"],
            )
        )
        expected += [
            {"id": a["id"], "match_id": b["id"], "place": n + 1}
            for n, b in enumerate(matches[:3])
        ]
    matches_df = joins.best_matches(
        frame(spark, left), frame(spark, right), replace(RULE, skip_self=True), k=3
    )
    assert_same_rows(matches_df, expected)


def test_skewed_group_is_split_across_tasks(spark):
    def count_rows(tile):
        yield {"rows": [len(tile.ids)]}

    skewed_df = spark.range(3000).selectExpr(
        "string(id) AS id", "if(id % 3 = 0, -1, id % 40) AS group"
    )
    sizes = [
        row["rows"]
        for row in rows_of(
            map_tiles(
                skewed_df, None, MatchRule(block_rows=100), count_rows, "rows long"
            )
        )
    ]
    assert max(sizes) < 260


def expected_canonical_ids(rows):
    batch = [
        row | {"news_id": row["id"], "relevance_score": 0, "created_at": 0}
        for row in rows
    ]
    return {
        news_id: canonical_id
        for news_id, canonical_id in brute_force.find_canonical_ids(batch).items()
        if canonical_id
    }


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_include_transitive_matches(spark, rows, edges_per_task):
    groups = {row["id"]: frozenset([row["id"]]) for row in rows}
    for a, b in itertools.combinations(rows, 2):
        if (brute_force.cosine_similarity(a["vector"], b["vector"]) or 0) >= 0.8:
            merged = groups[a["id"]] | groups[b["id"]]
            groups.update(dict.fromkeys(merged, merged))
    components_df = components.find_match_components(
        frame(spark, rows), replace(RULE, min_trgm=None), edges_per_task
    )
    labels = collect_by_key(components_df, "id", "component")
    actual = {
        frozenset(node_id for node_id in labels if labels[node_id] == label)
        for label in labels.values()
    }
    assert actual == {group for group in groups.values() if len(group) > 1}


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.float32,
        (5, 40),
        elements=st.floats(width=32, allow_nan=False, allow_infinity=False),
    )
)
def test_integer_prefilter_keeps_pair_at_exact_threshold(values):
    cosines = CosineSimilarity(values)
    for (i, j), sim in np.ndenumerate(cosines.of_all(slice(None), slice(None))):
        if not np.isnan(sim):
            candidate_mask = np.zeros((1, 1), bool)
            cosines.sieve(sim)(candidate_mask, slice(i, i + 1), slice(j, j + 1))
            assert candidate_mask.all()
