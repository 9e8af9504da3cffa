"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in each word. The Viterbi algorithm then tracks only the best
score and its token count at each position, so no backtracking is needed. Counting requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from vitrine.llm.texts import Words, as_binary, flat, to_valid_utf8, make_sliced_udf
from vitrine.llm.vocabularies import CACHED_WORDS
from vitrine.operators.skew import repartition_if_small
from vitrine.session import ship_package

# SentencePiece's space marker, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def with_token_count(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in each text's highest-scoring segmentation.

    ``model_file`` is a SentencePiece model. Its normalizer is applied, and its pieces and scores are read as a
    unigram vocabulary. For other model types, the counts will not match the model's own encoder.

    Null and empty texts have zero tokens, and texts are never truncated. All rows and other columns are
    preserved. See ``PieceCounter`` for tie-breaking rules.
    """
    ship_package(docs.sparkSession)
    model = Path(model_file).read_bytes()
    _load(model)
    return repartition_if_small(docs).withColumn(
        "n_tokens",
        make_sliced_udf(partial(_count_tokens, model=model), "bigint")(
            to_valid_utf8(text_col)
        ),
    )


class PieceCounter:
    """Token counter that matches the unigram model of the ``tokenizers`` library.

    Scores accumulate in double precision. Ties at a position go to the path with the longer final piece.
    An out-of-vocabulary character may be treated as unknown: with ``byte_fallback`` it counts as one token per
    UTF-8 byte; otherwise consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        if SPACE not in scores or any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError(
                "the vocabulary must have the space as a piece, and no piece that spans two words"
            )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback
        self._word_count = lru_cache(CACHED_WORDS)(self._viterbi)

    def count(self, normalized_texts: pa.Array) -> np.ndarray:
        """Return the token count of each normalized text. Words are split at the start of each run of spaces."""
        data, offsets = flat(normalized_texts)
        first_byte, second_byte, third_byte = SPACE.encode()
        space_offsets = np.flatnonzero(
            (data[:-2] == first_byte)
            & (data[1:-1] == second_byte)
            & (data[2:] == third_byte)
        )
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[space_offsets] = True
        is_boundary[space_offsets + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Words.of(
            pa.LargeListArray.from_arrays(
                np.searchsorted(boundaries, offsets), as_binary(data, boundaries)
            )
        )
        distinct_words = words.distinct.view(pa.string()).to_numpy(zero_copy_only=False)
        return words.total_per_text(
            np.fromiter(map(self._word_count, distinct_words), np.int64)
        )

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, self._unknown)
                for i, character in enumerate(word)
                if character not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Indexed by inclusive end position, so the empty prefix is at index -1.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], increment = score, 1
                if is_unknown:
                    increment = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else end - 1 not in unknown_ends
                    )
                    unknown_ends.add(end)
                token_counts[end] = token_counts[end - length] + increment
        return token_counts[len(word) - 1]


@lru_cache(maxsize=1)
def _load(model: bytes) -> tuple[SentencePieceProcessor, PieceCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = dict(
        zip(processor.id_to_piece(regular_ids), processor.get_score(regular_ids))
    )
    return processor, PieceCounter(
        scores, byte_fallback=any(map(processor.is_byte, range(len(processor))))
    )


def _count_tokens(texts: pa.Array, model: bytes) -> pa.Array:
    processor, counter = _load(model)
    return pa.array(
        counter.count(
            pa.array(map(processor.normalize, texts.to_pylist()), pa.large_string())
        )
    )
