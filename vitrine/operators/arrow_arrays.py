"""Vector conversion between Arrow and NumPy within a task, without creating a Python object per value."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Round scores to this many decimals when ranking, so floating-point summation order cannot break ties.
SCORE_DECIMALS = 6

BYTES_PER_CHUNK = 2**22

_COSINES_PER_BATCH = 2**18


def iter_chunks(*columns: pa.Array | pa.RecordBatch) -> Iterator[tuple]:
    """Split equal-length columns into chunks of at most ``BYTES_PER_CHUNK``. An oversized row gets its own chunk.

    Spark sends up to 10,000 rows per batch, and processing them takes many times their size in memory.
    """
    midpoint = len(columns[0]) // 2
    if not midpoint or sum(column.nbytes for column in columns) <= BYTES_PER_CHUNK:
        yield columns
        return
    yield from iter_chunks(*(column[:midpoint] for column in columns))
    yield from iter_chunks(*(column[midpoint:] for column in columns))


def apply_in_chunks(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``func`` to each chunk from ``iter_chunks`` and concatenate. It must process rows independently."""
    return pa.concat_arrays([func(*chunk) for chunk in iter_chunks(*columns)])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero, so their cosine similarities are 0."""
    matrix = np.asarray(matrix, dtype=np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of non-null, equal-length vectors to a matrix and apply ``normalize_rows``."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return normalize_rows(
        values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    )


def iter_cosine_batches(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between two sets of unit vectors, batching ``queries`` to limit memory use."""
    batch_size = max(64, _COSINES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        yield queries[start : start + batch_size] @ candidates.T


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and values."""
    combined = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    return pc.list_parent_indices(combined).to_numpy(), combined.flatten()


def build_padding_mask(lists: pa.Array) -> np.ndarray:
    """Build a boolean mask for short lists padded to the maximum length. True marks non-padding positions."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.arange(lengths.max(initial=1)) < lengths[:, None]


def padded_unit_vectors(lists: pa.Array, mask: np.ndarray) -> np.ndarray:
    """Convert lists of vectors to a normalized (rows, max length, dimensions) array, zero-filling missing vectors."""
    vectors = pc.list_flatten(lists)
    valid_mask = mask.copy()
    valid_mask[mask] = vectors.is_valid().to_numpy(zero_copy_only=False)
    normalized = unit_vectors(vectors.drop_null())
    padded = np.zeros((*mask.shape, normalized.shape[1]))
    padded[valid_mask] = normalized
    return padded


def as_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert each row of ``matrix`` to an Arrow list, optionally keeping only values where ``mask`` is true."""
    mask = np.ones(matrix.shape, dtype=bool) if mask is None else mask
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(matrix[mask])
    )
