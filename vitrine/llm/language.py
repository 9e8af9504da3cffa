"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are stored by slot,
with one bit per language, so ANDing a few slots gives all languages that contain an n-gram. A text is assigned
the language that matches the most of its n-grams, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.rows import pack_row, unpack_row
from vitrine.llm.texts import (
    Words,
    extract_letter_code_points,
    mix64,
    to_valid_utf8,
    make_sliced_udf,
    iter_slices,
)
from vitrine.operators.skew import repartition_if_small
from vitrine.session import ship_package
from vitrine.storage import scratch_scope, stage

UNDETERMINED = "und"
GRAM_LENGTHS = (2, 3, 4)
N_SLOTS = 2**20
N_PROBES = 3
MIN_SCORE = 0.3
# Limits the filter data collected to the driver and sent to tasks: one bit per slot per language.
MAX_FILTER_BYTES = 2**28

# An n-gram is typical of a language if it meets both a minimum frequency in that language and a minimum ratio to
# its highest frequency in any language. This keeps quoted and mislabelled text out of the filters.
MIN_FREQUENCY = 1e-6
MIN_RELATIVE_FREQUENCY = 0.2


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Row ``i`` of ``masks`` packs each slot's bits for languages ``8 i`` to ``8 i + 7``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's ``language``, with the fraction of its n-grams matching that language as ``score``."""
        scores = self.shares(texts)
        is_known = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        best_idx = np.where(
            is_known,
            scores.argmax(axis=1) if self.languages else 0,
            len(self.languages),
        )
        language = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        best_score = np.where(is_known, scores.max(axis=1, initial=0).clip(max=1), 0.0)
        return pa.StructArray.from_arrays([language, best_score], ["language", "score"])

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams that belong to each language."""
        words = Words.of(pc.ascii_split_whitespace(texts))
        ngram_counts = np.zeros(len(words.distinct), dtype=np.int64)
        hit_counts = np.zeros(
            (len(self.languages), len(words.distinct)), dtype=np.int32
        )
        for word_idx, hashes in _hash_ngrams(words.distinct):
            word_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            ngram_counts[word_idx[word_starts]] += np.diff(
                word_starts, append=len(word_idx)
            )
            slots = [
                _slot_index(hashes, hashes >> 32, probe, self.masks.shape[1])
                for probe in range(N_PROBES)
            ]
            for row, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce([masks[slot] for slot in slots])
                for bit, hits in enumerate(hit_counts[8 * row : 8 * row + 8]):
                    hits[word_idx[word_starts]] += np.add.reduceat(
                        matches >> bit & 1, word_starts, dtype=np.int32
                    )

        scores = np.zeros((len(texts), len(self.languages)))
        ngrams_per_text = np.maximum(words.total_per_text(ngram_counts), 1)
        for lang_idx, (hits, fp_rate) in enumerate(
            zip(hit_counts, self.false_positive_rates)
        ):
            scores[:, lang_idx] = (
                words.total_per_text(hits) / ngrams_per_text - fp_rate
            ) / max(1 - fp_rate, 1e-9)
        return scores


def fit_languages(
    docs: DataFrame,
    n_slots: int = N_SLOTS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-gram counts of labelled documents.

    Rows with no language label or no letters are ignored, and duplicate rows are counted each time. Without usable
    training data, the filters contain no languages. Counts are pre-aggregated within each task before the shuffle.
    """
    if n_slots < 64 or n_slots.bit_count() != 1:
        raise ValueError(f"n_slots must be a power of two from 64 on, not {n_slots}")
    ship_package(docs.sparkSession)
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        to_valid_utf8(text_col).alias("text"),
    )
    partial_counts = repartition_if_small(labelled.dropna()).mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    with scratch_scope(docs.sparkSession):
        counts = stage(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
            "gram-counts",
        )
        max_languages = 8 * MAX_FILTER_BYTES // n_slots
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .limit(max_languages + 1)
            .toArrow()
        )
        if len(totals) > max_languages:
            raise ValueError(
                f"filters of {n_slots} slots can hold at most {max_languages} languages"
            )
        bits = _build_filter_bits(
            counts.join(F.broadcast(docs.sparkSession.createDataFrame(totals)), "lang"),
            n_slots,
        )

    languages = tuple(sorted(totals["lang"].to_pylist()))
    masks = np.zeros(((len(languages) + 7) // 8, n_slots), dtype=np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, language in enumerate(languages):
        lang_bits = bits.filter(pc.equal(bits["lang"], language))
        packed = np.zeros(n_slots // 64, dtype="<i8")
        packed[lang_bits["part"].to_numpy()] = lang_bits["bits"].to_numpy()
        is_set = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[lang_idx // 8] |= is_set << lang_idx % 8
        fill_ratios[lang_idx] = is_set.mean()
    return LanguageFilters(languages, masks, fill_ratios**N_PROBES)


def with_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score`` (0 to 1) without a shuffle.

    Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    filters contain no languages. Ties are broken by language name. All rows and other columns are preserved.
    """
    output_cols = {
        "lang_pred": F.col("guess.language"),
        "lang_score": F.col("guess.score"),
    }
    return unpack_row(
        _with_prediction(docs, filters, text_col).withColumns(output_cols), *output_cols
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``. Adds no columns.

    ``wanted`` defaults to all fitted languages. Texts that ``with_language`` labels ``und`` are always dropped.
    """
    wanted = sorted(
        set(filters.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    is_match = F.col("guess.language").isin(wanted) & (
        F.col("guess.score") >= min_score
    )
    return unpack_row(_with_prediction(docs, filters, text_col).filter(is_match))


def _with_prediction(
    docs: DataFrame, filters: LanguageFilters, text_col: str
) -> DataFrame:
    ship_package(docs.sparkSession)
    identify_udf = make_sliced_udf(
        filters.identify, "struct<language: string, score: double>"
    )
    return pack_row(
        repartition_if_small(docs),
        guess=evaluate_once(identify_udf(to_valid_utf8(text_col))),
    )


def _build_filter_bits(counts: DataFrame, n_slots: int) -> pa.Table:
    """Return the slots set by each language's typical n-grams, as one ``bits`` bitmask per 64-slot ``part``."""
    frequency = F.col("n") / F.col("total")
    with_max = counts.withColumn(
        "highest", F.max(frequency).over(Window.partitionBy("gram"))
    )
    typical = with_max.filter(
        frequency
        >= F.greatest(F.lit(MIN_FREQUENCY), F.col("highest") * MIN_RELATIVE_FREQUENCY)
    )
    slots = [
        _slot_index(F.col("gram"), F.shiftright("gram", 32), probe, n_slots)
        for probe in range(N_PROBES)
    ]
    return (
        typical.select("lang", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("lang", F.shiftright("slot", 6).alias("part"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )


def _slot_index[Values: (np.ndarray, Column)](
    hashes: Values, high_bits: Values, probe: int, n_slots: int
) -> Values:
    """Compute slots by double hashing. Shared by filter construction and lookup so that both agree."""
    return (hashes + (2 * high_bits + 1) * probe) % n_slots


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending word indices and the corresponding 62-bit n-gram hashes for each n-gram length.

    An n-gram lies within a single run of letters, but may include the boundary on either side.
    """
    code_points, word_idx = extract_letter_code_points(words)
    is_letter = code_points > 0
    hashes = code_points.astype(np.uint64)
    is_valid = is_letter[:-1] | is_letter[1:]
    for length in range(2, max(GRAM_LENGTHS) + 1):
        hashes = hashes[:-1] * 0x100000001B3 + code_points[length - 1 :]
        if length > 2:
            is_valid = is_valid[:-1] & is_letter[length - 2 : -1]
        if length in GRAM_LENGTHS:
            starts = np.flatnonzero(is_valid)
            yield word_idx[starts], (mix64(hashes[starts] * 8 + length) >> 2).view(
                np.int64
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_slices(pc.binary_length(texts)):
                words = Words.of(pc.ascii_split_whitespace(texts[text_slice]))
                word_counts = np.bincount(words.numbers)
                for word_idx, hashes in _hash_ngrams(words.distinct):
                    encoded = pa.array(hashes).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), word_counts[word_idx]
                    ).astype(np.int64)
                    lang = pa.repeat(language.as_py(), len(counts))
                    yield pa.record_batch(
                        {"lang": lang, "gram": encoded.dictionary, "n": counts}
                    )
