"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. Words one bit
apart often decode to the same codeword. For a word on the boundary of its Hamming sphere, neighbours also decode to
five others. Each word therefore has up to six nearby codewords, which include the decoded codeword of every word
one bit away.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np

# Generator polynomial of the (23, 12, 7) code, and the bit widths of the fingerprint segments.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11
SEGMENT_BITS = (22, 21, 21)

# Above this Hamming distance, every segment could differ by two bits, so a shared key is not guaranteed.
MAX_DISTANCE = 2 * len(SEGMENT_BITS) - 1


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: its own first, then its neighbours', padded with its own."""
    parity, corrections = _build_lookup_tables()
    message = words >> CHECK_BITS
    return (
        message[:, None] ^ corrections[parity[message] ^ (words & (2**CHECK_BITS - 1))]
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and blocking keys such that fingerprints within ``max_distance`` bits share a key.

    Enumerates every allocation of ``max_distance`` bit errors to the segments, so at least one covers any matching
    pair. Each allocation builds keys from the raw bits of error-free segments and the codeword indices of segments
    with one error. At distance 3, this gives about fifty keys of at least 33 bits per fingerprint.
    """
    shifts = np.cumsum((0, *SEGMENT_BITS[:-1]))
    segments = [
        (fingerprints >> shift) & (2**width - 1)
        for shift, width in zip(shifts, SEGMENT_BITS)
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    # Two neighbouring words always share the higher of their own codeword indices, so lower ones can be skipped.
    codeword_masks = [
        (indices > indices[:, :1]) | (np.arange(6) == 0) for indices in codewords
    ]

    allocations = [
        errs
        for errs in product(range(max_distance + 1), repeat=len(segments))
        if sum(errs) == max_distance
    ]
    all_rows, all_keys = [], []
    for allocation_idx, allocation in enumerate(allocations):
        rows = np.arange(len(fingerprints))
        keys = np.full(len(fingerprints), allocation_idx)
        for segment_idx, n_errors in enumerate(allocation):
            if n_errors == 0:
                keys = keys << SEGMENT_BITS[segment_idx] | segments[segment_idx][rows]
            elif n_errors == 1:
                prefix_idx, codeword_idx = np.nonzero(codeword_masks[segment_idx][rows])
                rows = rows[prefix_idx]
                keys = (
                    keys[prefix_idx] << (WORD_BITS - CHECK_BITS)
                    | codewords[segment_idx][rows, codeword_idx]
                )
        all_rows.append(rows)
        all_keys.append(keys)
    return np.concatenate(all_rows), np.concatenate(all_keys)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return check bits by message and, by syndrome, the XOR masks that map message bits to six codeword indices."""
    bits = 1 << np.arange(WORD_BITS)
    patterns = np.array(
        [
            sum(set_bits)
            for weight in range(4)
            for set_bits in combinations(bits.tolist(), weight)
        ]
    )
    errors = patterns[np.argsort(_compute_syndromes(patterns))]
    neighbour_corrections = (
        errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(bits)] ^ bits
    ) >> CHECK_BITS
    corrections = np.repeat(errors[:, None] >> CHECK_BITS, 6, axis=1)
    for row, candidates in zip(corrections, neighbour_corrections.tolist()):
        alternatives = sorted(set(candidates) - {row[0]})
        row[1 : 1 + len(alternatives)] = alternatives
    return (
        _compute_syndromes(np.arange(2 ** (WORD_BITS - CHECK_BITS)) << CHECK_BITS),
        corrections,
    )
