"""Tests for embedding whitening, checked against a NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import block_matrices, jobs
from newsloom.llm.whitening import max_covariance_error, whiten
from tests.llm.support import with_colliding_columns
from tests.support import collect_by_key, read_rows, get_sample_dir


def frame(spark, vectors, partitions=5):
    table = pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64())})
    table = table.append_column(
        "embedding", pa.array(list(vectors), pa.list_(pa.float64()))
    )
    return spark.createDataFrame(table).repartition(partitions)


def to_matrix(df):
    whitened_by_id = collect_by_key(df, "vec_id", "whitened")
    return np.array([whitened_by_id[vec_id] for vec_id in sorted(whitened_by_id)])


def assert_matches_svd_whitening(actual, vectors):
    """Assert that ``actual`` matches SVD whitening of ``vectors``, up to the sign of each component."""
    expected = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)[0][
        :, : actual.shape[1]
    ]
    expected *= np.sqrt(len(vectors)) * np.sign((expected * actual).sum(0))
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("block_values", [18, 1 << 19])
def test_whitens_vectors_with_large_mean_for_any_block_size(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e7
    vectors[::3] = vectors[0]
    whitened_df, model = whiten(
        frame(spark, vectors), components=4, block_values=block_values
    )
    assert to_matrix(whitened_df).shape == (400, 4)
    assert_matches_svd_whitening(to_matrix(whitened_df), vectors)
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert model.explained == pytest.approx(variances[:4] / variances.sum())
    assert max_covariance_error(whitened_df) < 1e-8


def test_blocks_are_multiplied_in_bounded_batches(spark, monkeypatch):
    original_centred = block_matrices.BlockBatch.centred
    batch_sizes = []
    monkeypatch.setattr(block_matrices, "WAVE_BLOCKS", 20)
    monkeypatch.setattr(
        block_matrices.BlockBatch,
        "centred",
        lambda *args: batch_sizes.append(args[0].blocks) or original_centred(*args),
    )
    vectors = np.random.default_rng(2).normal(1e5, [1, 2, 5], size=(240, 3))
    whitened_df, model = whiten(frame(spark, vectors, partitions=6), block_values=15)
    assert model.rows == 240 and 20 <= max(batch_sizes) < 30
    assert_matches_svd_whitening(to_matrix(whitened_df), vectors)


def test_block_batch_reads_only_its_own_files(spark, monkeypatch):
    monkeypatch.setattr(block_matrices, "WAVE_BLOCKS", 1)
    df = spark.range(40, numPartitions=4).selectExpr(
        "array(id, 1) AS vector", "id AS carried"
    )
    batches = block_matrices.RowBlocks.of(df, 2).waves
    assert [(batch.rows, batch.table.rdd.getNumPartitions()) for batch in batches] == [
        (10, 1)
    ] * 4


def test_fitted_model_transforms_unseen_rows(spark):
    train_vectors, test_vectors = np.random.default_rng(1).normal(
        3, [1, 2, 5], size=(2, 50, 3)
    )
    _, model = whiten(frame(spark, train_vectors))
    transformed_df = model.transform(frame(spark, test_vectors))
    assert to_matrix(transformed_df) == pytest.approx(
        (test_vectors - train_vectors.mean(0)) @ model.matrix
    )
    assert max_covariance_error(transformed_df) == pytest.approx(
        np.abs(np.cov(to_matrix(transformed_df).T, bias=True) - np.eye(3)).max()
    )


def test_handles_edge_case_rows(spark):
    collinear_vectors = [[0.0, 0.0], [1.0, 2.0], [1.0, 2.0], [2.0, 4.0]]
    invalid_vectors = [None, [], [1.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    df = with_colliding_columns(
        frame(spark, collinear_vectors + invalid_vectors)
    ).selectExpr("*", "1 AS whitened", "2 AS values", "3 AS own")
    whitened_df, model = whiten(df)
    assert whitened_df.columns == [
        *df.drop("embedding", "whitened").columns,
        "whitened",
    ]
    whitened_by_id = collect_by_key(whitened_df, "vec_id", "whitened")
    assert [whitened_by_id[vec_id] for vec_id in range(4, 10)] == [
        None
    ] * 6 and model.rows == 4
    assert np.array([whitened_by_id[vec_id] for vec_id in range(4)]) == pytest.approx(
        np.sqrt(2) * np.c_[[-1, 0, 0, 1]]
    )


def test_explicit_dimensions_read_input_once_even_with_fully_invalid_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(30, 3))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = frame(spark, [*vectors, *[[1.0, 2.0]] * 60]).sortWithinPartitions("vec_id")
    whitened_df, _ = whiten(
        df.mapInArrow(count_rows_read, df.schema), block_values=9, dimensions=3
    )
    whitened_by_id = collect_by_key(whitened_df, "vec_id", "whitened")
    assert [whitened_by_id[vec_id] for vec_id in range(30, 90)] == [
        None
    ] * 60 and rows_read.value == 90
    assert_matches_svd_whitening(
        np.array([whitened_by_id[vec_id] for vec_id in range(30)]), vectors
    )


@pytest.mark.parametrize("count", [0, 1, 7])
def test_zero_variance_yields_no_components(spark, count):
    whitened_df, _ = whiten(frame(spark, [[0.1, 0.7]] * count))
    assert collect_by_key(whitened_df, "vec_id", "whitened") == dict.fromkeys(
        range(count), []
    )
    assert max_covariance_error(whitened_df) == 0


def test_sample_embeddings_match_svd_whitening(spark):
    vectors = collect_by_key(
        read_rows(get_sample_dir(), "embeddings"), "vec_id", "embedding"
    )
    whitened = to_matrix(jobs.whitened_embeddings(spark, get_sample_dir()))
    assert_matches_svd_whitening(
        whitened, np.array([vectors[vec_id] for vec_id in sorted(vectors)])
    )
