"""Column expressions for embeddings: validation, parsing, quantization, L2 norm and cosine similarity."""

import math
import struct
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    expr,
    regexp_extract,
    size,
    split,
)

NUMBER_LIST_PATTERN = r"\A\s*\[([-+0-9.eE,\s]*)\]\s*\z"

# Header preceding a vector's compressed int8 codes: the scale factor and the quantization error.
QUANTIZED_HEADER_FORMAT = "<fd"


def is_finite(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` elements and that none is null, NaN or infinite."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    all_finite = (array_max(vector) < math.inf) & ~array_contains(
        vector, expr("float('-inf')")
    )
    return ((size(vector) == dimensions) & all_finite).eqNullSafe(True)


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector is valid for cosine similarity: finite, nonzero and of the expected size."""
    return is_finite(vector, dimensions) & (
        (array_max(vector) > 0) | (array_min(vector) < 0)
    )


def parse_vector(text: Column | str) -> Column:
    """Parse '[0.5,-1,...]' into a float array. Malformed values become null elements; see `is_finite`."""
    return split(regexp_extract(text, NUMBER_LIST_PATTERN, 1), ",").try_cast(
        "array<float>"
    )


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector of any size in double precision, treating null elements as zero."""

    @arrow_udf("double")
    def norm_udf(vectors: pa.Array) -> pa.Array:
        squared_norms = np.zeros(len(vectors))
        for chunk in iter_cache_slices(len(vectors)):
            values = vectors[chunk].flatten().fill_null(0).to_numpy().astype(np.float64)
            sizes = vectors[chunk].value_lengths().fill_null(0).to_numpy()
            squared_norms[chunk][sizes > 0] = np.add.reduceat(
                values**2, (np.cumsum(sizes) - sizes)[sizes > 0]
            )
        return pa.array(
            np.sqrt(squared_norms),
            mask=vectors.is_null().to_numpy(zero_copy_only=False),
        )

    return norm_udf(vector)


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert Arrow lists or `packed` vectors to a matrix with one row per vector. Invalid vectors become zero rows."""
    if _is_packed(vectors):
        has_expected_size = vectors.is_valid().to_numpy(zero_copy_only=False)
        values = _unpack_vectors(vectors.drop_null().to_pylist(), dimensions)
    else:
        has_expected_size = (
            vectors.value_lengths().to_numpy(zero_copy_only=False) == dimensions
        )
        values = (
            (vectors if has_expected_size.all() else vectors.filter(has_expected_size))
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
    matrix = np.zeros((len(vectors), dimensions), np.float32)
    matrix[has_expected_size] = values.reshape(-1, dimensions)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return matrix


def all_quantized(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> bool:
    """Check that the vectors are `packed` and that none is stored as raw floats."""
    return (
        _is_packed(vectors)
        and not pc.any(pc.equal(pc.binary_length(vectors), 4 * dimensions)).as_py()
    )


def as_codes(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to an int8 matrix, using a quarter of the memory of `as_matrix`. Requires `all_quantized`.

    Scale factors are not applied, since they don't affect cosine similarity.
    """
    matrix = np.zeros((len(vectors), dimensions), np.int8)
    if quantized := vectors.drop_null().to_pylist():
        matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = _decompress_codes(
            quantized, dimensions
        )
    return matrix


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot products of corresponding rows in double precision."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def iter_cache_slices(num_vectors: int) -> Iterator[slice]:
    """Yield slices that split the vectors into chunks small enough to fit in the CPU cache."""
    return (slice(start, start + 128) for start in range(0, num_vectors, 128))


def packed(vector: Column | str, dimensions: int, tolerance: float = 0) -> Column:
    """Serialize a vector to binary; null if invalid. Spark transfers binary to Python much faster than arrays.

    A vector is stored as compressed int8 codes, under a quarter of the size, if its quantization error is at most
    ``tolerance``, and as raw floats otherwise. The default is therefore lossless and only shrinks vectors that
    were already quantized.
    """

    @arrow_udf("binary")
    def pack_udf(vectors: pa.Array) -> pa.Array:
        return pack_vectors(vectors, dimensions, tolerance)

    return pack_udf(vector)


def unpacked(vector: Column | str, dimensions: int) -> Column:
    """Deserialize a `packed` vector to a float array."""

    @arrow_udf("array<float>")
    def unpack_udf(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1) * dimensions
        return pa.ListArray.from_arrays(
            offsets, as_matrix(vectors, dimensions).reshape(-1), mask=vectors.is_null()
        )

    return unpack_udf(vector)


def pack_vectors(vectors: pa.Array, dimensions: int, tolerance: float = 0) -> pa.Array:
    """Serialize an Arrow array of vectors to the `packed` format, for use inside a task."""
    codec, serialized = pa.Codec("zstd", 1), []
    for chunk in iter_cache_slices(len(vectors)):
        matrix = as_matrix(vectors[chunk], dimensions)
        for row, codes, scale, error in zip(matrix, *_quantize(matrix)):
            encodings = [row.tobytes()]
            if error <= tolerance:
                encodings.append(
                    struct.pack(QUANTIZED_HEADER_FORMAT, scale, error)
                    + codec.compress(codes, asbytes=True)
                )
            serialized.append(None if math.isnan(error) else min(encodings, key=len))
    return pa.array(serialized, pa.binary())


def quantization_errors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return each `packed` vector's quantization error, or 0 if it is stored losslessly.

    The error is an upper bound on the distance between the original and quantized vectors after normalization.
    The cosine similarity of two decoded vectors is off by at most the sum of their errors: for unit vectors u and v
    quantized to u' and v', dot(u, v) - dot(u', v') = dot(u - u', v) + dot(u', v - v'), and Cauchy-Schwarz bounds
    both terms.
    """
    if not _is_packed(vectors):
        return np.zeros(len(vectors))
    quantized = (
        data if data and len(data) != 4 * dimensions else None
        for data in vectors.to_pylist()
    )
    return np.array(
        [
            struct.unpack_from(QUANTIZED_HEADER_FORMAT, data)[1] if data else 0.0
            for data in quantized
        ]
    )


def _is_packed(vectors: pa.Array) -> bool:
    return pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type)


def _quantize(matrix: np.ndarray) -> tuple[np.ndarray, list[float], list[float]]:
    """Return each row's int8 codes, scale factor and quantization error. The error is NaN for an all-zero row.

    Scale factors are powers of two, so scaling adds no rounding error. The distance between normalized x and y is
    at most 2|x - y| / (|x| + |y|) (Dunkl and Williams, 1964).
    """
    exponents = np.frexp(np.abs(matrix).max(axis=1).astype(np.float64) / 127)[1]
    scales = np.ldexp(np.float32(1), exponents.clip(-126, 121))[:, None]
    codes = np.rint(matrix / scales).clip(-127, 127)
    dequantized = codes * scales
    errors = np.where(matrix.any(axis=1), 0.0, np.nan)
    if (is_lossy := (dequantized != matrix).any(axis=1)).any():
        x, y = matrix[is_lossy], dequantized[is_lossy]
        residual_norm, x_norm, y_norm = (
            np.sqrt(rowwise_dot(rows, rows)) for rows in (x - y, x, y)
        )
        # The epsilon accounts for double-precision rounding when computing cosine similarity.
        errors[is_lossy] = 2 * residual_norm / (x_norm + y_norm) + 1e-12
    return codes.astype(np.int8), scales[:, 0].tolist(), errors.tolist()


def _unpack_vectors(vectors: list[bytes], dimensions: int) -> np.ndarray:
    is_quantized = np.array([len(data) != 4 * dimensions for data in vectors], bool)
    matrix = np.empty((len(vectors), dimensions), np.float32)
    matrix[~is_quantized] = np.frombuffer(
        b"".join(compress(vectors, ~is_quantized)), np.float32
    ).reshape(-1, dimensions)
    if quantized := list(compress(vectors, is_quantized)):
        scales = np.array(
            [
                struct.unpack_from(QUANTIZED_HEADER_FORMAT, data)[0]
                for data in quantized
            ],
            np.float32,
        )
        matrix[is_quantized] = (
            _decompress_codes(quantized, dimensions) * scales[:, None]
        )
    return matrix


def _decompress_codes(quantized: list[bytes], dimensions: int) -> np.ndarray:
    # Decompress the concatenated zstd frames in one call, which is much faster than one call per frame.
    frames = b"".join(
        data[struct.calcsize(QUANTIZED_HEADER_FORMAT) :] for data in quantized
    )
    return np.frombuffer(
        pa.Codec("zstd").decompress(frames, len(quantized) * dimensions), np.int8
    ).reshape(-1, dimensions)


def cosine_similarity(
    left: Column | str, right: Column | str, dimensions: int
) -> Column:
    """Compute the cosine similarity of two vectors in double precision; null if either is invalid.

    Uses an Arrow UDF because Spark interprets higher-order array functions element by element, which is several
    times slower.
    """

    @arrow_udf("double")
    def cosine_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        dot_products, norm_products = np.zeros((2, len(a)))
        for chunk in iter_cache_slices(len(a)):
            x = as_matrix(a[chunk], dimensions)
            y = as_matrix(b[chunk], dimensions)
            dot_products[chunk], norm_products[chunk] = rowwise_dot(x, y), np.sqrt(
                rowwise_dot(x, x) * rowwise_dot(y, y)
            )
        return pa.array(
            np.clip(
                dot_products / np.where(norm_products > 0, norm_products, 1), -1, 1
            ),
            mask=norm_products == 0,
        )

    return cosine_udf(left, right)
