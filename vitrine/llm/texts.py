"""Helpers for vectorized text processing on flat arrays within a task, a few megabytes at a time."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task's working memory is a small multiple of this size or of its longest text, whichever is larger.
SLICE_BYTES = 2**21


def to_valid_utf8(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def iter_slices(sizes: pa.Array | np.ndarray) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to about ``SLICE_BYTES``. Rows are never split."""
    sizes = np.asarray(sizes, dtype=np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def make_sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a non-null string or binary column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(pc.binary_length(values)):
                yield function(values[row_slice])

    return F.arrow_udf(apply, result_type)


def flat(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into one ``dtype`` array and its offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``. This is the inverse of ``flat``."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_by_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so expensive work runs once per distinct word."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> Words:
        """Dictionary-encode ``word_lists``, which holds one list of words per text."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )

    def total_per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts``, which has one entry per distinct word, over the words of each text."""
        return np.diff(sizes_to_offsets(counts[self.numbers])[self.offsets])


def extract_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts and the index of the text each belongs to.

    Characters other than letters and combining marks map to 0, and each text is padded with a 0 on both sides.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        flat(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return _lower_case_letters()[code_points], np.repeat(
        np.arange(len(texts)), pc.utf8_length(padded).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@cache
def _lower_case_letters() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    characters = pa.array(code_points.view("<U1"))
    lowercased = pc.if_else(
        pc.match_substring_regex(characters, r"[\pL\pM]"),
        pc.utf8_lower(characters),
        "\0",
    )
    return np.frombuffer(
        flat(lowercased)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
