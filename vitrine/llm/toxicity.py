"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product of
their vectors. This captures interactions, such as an insult co-occurring with the mention of a group.

Terms are words and their stems, which cover inflected forms. Features are binary, so long texts do not dilute them.
A term that recurs throughout a text emits a second feature, which distinguishes abuse from a passing mention.

Terms are hashed into a sparse feature space of size 2 ** 31. Parameters are stored only for terms that are
significant in the training data, individually or in a pair. The number of selected terms is not capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.texts import (
    Words,
    as_binary,
    flat,
    group_by_row,
    extract_letter_code_points,
    mix64,
    to_valid_utf8,
    make_sliced_udf,
)
from vitrine.llm.training import Adam
from vitrine.operators.arrow_arrays import flatten_lists
from vitrine.operators.skew import repartition_if_small
from vitrine.session import ship_package
from vitrine.storage import scratch_scope, stage

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
N_FACTORS = 8
STEM_LENGTHS = (3, 4, 5, 6, 7)
# A term is recurring if it occurs at least twice, and on average at least once per this many words.
RECURRING_EVERY = 250

_N_STEPS, _BATCH_ROWS, _RATE = 1200, 256, 0.1
# L1 penalty on the weights and L2 penalty on the factors, relative to the log loss summed over all examples.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 4.0, 0.1
# Maximum hard examples per interaction search, and terms per block when counting co-occurrences.
_MISTAKES_PER_SEARCH, _TERMS_PER_SLAB = 1024, 256


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with one weight and one row of ``factors`` for each selected hash in ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, independently of the other texts in the batch."""
        return self.score_terms(hashed_terms(texts, self.terms))

    def score_terms(self, term_lists: pa.Array) -> pa.Array:
        """Return toxicity probabilities from precomputed ``hashed_terms`` output."""
        row_idx, term_idx = _find_term_positions(term_lists, self.terms)

        def sum_per_text(term_values: np.ndarray) -> np.ndarray:
            return np.bincount(row_idx, term_values[term_idx], len(term_lists))

        interactions = (
            sum(
                sum_per_text(factor) ** 2 - sum_per_text(factor**2)
                for factor in self.factors.astype(np.float64).T
            )
            / 2
        )
        damping = _pair_damping(np.bincount(row_idx, minlength=len(term_lists)))
        return pa.array(
            _sigmoid(self.bias + sum_per_text(self.weights) + interactions * damping),
            pa.float64(),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_factors: int = N_FACTORS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> FactorizationMachine:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by id hash.

    Spark first selects terms by testing each against the label. The model is then refitted until its errors reveal
    no new interacting terms. With ``n_factors=0``, the model is linear.

    Null ids and labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to 1. Null text is
    treated as empty. Duplicate rows count once, and a text shared by ``n`` ids has sample weight ``1 + ln n``, so
    heavily duplicated texts cannot dominate training. With no examples, every text scores 0.1.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels_by_id = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    labels_by_id = (
        labels_by_id.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        labels_by_id.join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )

    with scratch_scope(docs.sparkSession):
        labelled_df = texts.join(F.broadcast(sampled_labels), "id").withColumn(
            "text", to_valid_utf8("text")
        )
        deduplicated_df = labelled_df.groupBy("label", "text").agg(
            (1 + F.log(F.count_distinct("id"))).alias("weight")
        )
        examples = deduplicated_df.withColumns(
            {
                "draw": F.xxhash64("text", "label"),
                "terms": make_sliced_udf(hashed_terms, "array<int>")("text"),
            }
        )
        examples = stage(examples.drop("text"), "toxicity-examples")
        terms = _select_informative_terms(examples)
        while True:
            model = _fit_on_terms(examples, terms, n_factors)
            new_terms = (
                np.setdiff1d(
                    _select_interaction_terms(*_sample_hard_examples(examples, model)),
                    terms,
                )
                if n_factors
                else []
            )
            if not len(new_terms):
                return model
            terms = np.union1d(terms, new_terms)


def with_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` column, a score from 0 to 1. Scoring requires no shuffle.

    Texts are never truncated. Null and empty texts score the same as a text with no known terms.
    All rows and other columns are preserved.
    """
    ship_package(docs.sparkSession)
    return repartition_if_small(docs).withColumn(
        "toxicity", make_sliced_udf(model.score, "double")(to_valid_utf8(text_col))
    )


def drop_toxic(
    docs: DataFrame,
    model: FactorizationMachine,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_toxicity`` scores below ``threshold``, preserving the input schema."""
    ship_package(docs.sparkSession)
    return repartition_if_small(docs).filter(
        make_sliced_udf(model.score, "double")(to_valid_utf8(text_col)) < threshold
    )


def hashed_terms(texts: pa.Array, wanted: np.ndarray | None = None) -> pa.ListArray:
    """Return each text's sorted, distinct term hashes. ``wanted`` prefilters for speed but may admit extra terms."""
    words = Words.of(pc.ascii_split_whitespace(texts))
    word_idx, hashes = _stem_hashes(words.distinct)
    selection = (
        slice(None)
        if wanted is None
        else np.asarray(pc.is_in(hashes, pa.array(wanted >> 1)))
    )
    row_idx, terms = _terms(words, word_idx[selection], hashes[selection])
    return group_by_row(terms, row_idx, len(texts))


def _select_informative_terms(examples: DataFrame) -> np.ndarray:
    """Select the terms whose log-likelihood gain passes the Bayesian information criterion (BIC)."""
    totals = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1), F.sum(F.size("terms"))
    )
    n_examples, n_toxic, n_occurrences = totals.first()

    def log_likelihood(toxic_count: Column, n: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / n)).otherwise(0)
            for count in (toxic_count, n - toxic_count)
        )

    toxic_count, n = F.col("toxic"), F.col("n")
    gain = (
        log_likelihood(toxic_count, n)
        + log_likelihood(n_toxic - toxic_count, n_examples - n)
        - log_likelihood(F.lit(n_toxic), F.lit(n_examples))
    )
    grouped_by_term = examples.select(
        "label", F.explode("terms").alias("term")
    ).groupBy("term")
    informative_terms = grouped_by_term.agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")
    ).filter(2 * gain > math.log1p(n_occurrences or 0))
    return np.sort(informative_terms.select("term").toArrow()["term"].to_numpy())


def _sample_hard_examples(
    examples: DataFrame, model: FactorizationMachine
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Sample examples in proportion to their absolute prediction error, and return their terms and labels."""
    error = F.abs(F.arrow_udf(model.score_terms, "double")("terms") - F.col("label"))
    sampling_key = F.try_divide(F.pmod("draw", F.lit(2**32)) / 2**32, error)
    sampled_df = (
        examples.withColumn("luck", evaluate_once(sampling_key))
        .filter("luck < 1")
        .orderBy("luck", "draw")
        .limit(_MISTAKES_PER_SEARCH)
    )
    table = sampled_df.toArrow()
    return table["terms"], table["label"].to_numpy()


def _select_interaction_terms(
    term_lists: pa.ChunkedArray, labels: np.ndarray
) -> np.ndarray:
    """Select terms from the pairs most associated with one label in the hard examples, if significant."""
    row_idx, occurrences = flatten_lists(term_lists)
    terms, term_idx, counts = np.unique(
        occurrences.to_numpy(), return_inverse=True, return_counts=True
    )
    # A pair's chi-squared statistic is at most its row count, so rarer terms cannot be in a significant pair.
    chi2_threshold = 4 * math.log(len(terms) + 1)
    is_frequent = counts > chi2_threshold
    features = np.zeros((len(labels), is_frequent.sum()), dtype=np.float32)
    features[
        row_idx[is_frequent[term_idx]],
        (np.cumsum(is_frequent) - 1)[term_idx[is_frequent[term_idx]]],
    ] = 1
    max_chi2 = np.zeros(features.shape[1])
    features_by_class = [features[labels == label] for label in (0, 1)]
    for start in range(0, len(max_chi2), _TERMS_PER_SLAB):
        block = slice(start, start + _TERMS_PER_SLAB)
        clean_counts, toxic_counts = (
            matrix[:, block].T @ matrix for matrix in features_by_class
        )
        max_chi2[block] = (
            (toxic_counts - clean_counts) ** 2
            / np.maximum(toxic_counts + clean_counts, 1)
        ).max(axis=1)
    return terms[is_frequent][
        max_chi2 > max(chi2_threshold, max_chi2.max(initial=0) / 2)
    ]


def _fit_on_terms(
    examples: DataFrame, terms: np.ndarray, n_factors: int
) -> FactorizationMachine:
    """Collect a bit-packed feature matrix for ``terms`` and fit a model on the driver."""

    @F.arrow_udf("binary")
    def pack_features(term_lists: pa.Array) -> pa.Array:
        packed, (row_idx, term_idx) = np.zeros(
            (len(term_lists), (len(terms) + 7) // 8), dtype=np.uint8
        ), _find_term_positions(term_lists, terms)
        np.bitwise_or.at(
            packed, (row_idx, term_idx // 8), (128 >> term_idx % 8).astype(np.uint8)
        )
        return as_binary(
            packed.ravel(), np.arange(len(term_lists) + 1) * packed.shape[1]
        )

    sample = (
        examples.select("draw", "label", "weight", pack_features("terms").alias("bits"))
        .toArrow()
        .sort_by("draw")
    )
    packed = flat(sample["bits"].combine_chunks())[0].reshape(
        len(sample), (len(terms) + 7) // 8
    )
    return _minimize_log_loss(
        terms,
        packed,
        sample["label"].to_numpy(),
        sample["weight"].to_numpy(),
        n_factors,
    )


def _minimize_log_loss(
    terms: np.ndarray,
    packed: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_factors: int,
) -> FactorizationMachine:
    """Minimize log loss with an adaptive lasso (Zou, 2006), which penalizes individually weak terms more."""
    rng = np.random.default_rng(0)
    prior = (sample_weights @ labels + 0.1) / (sample_weights.sum() + 1)
    bias = np.array([np.log(prior / (1 - prior))], dtype=np.float32)
    weights = np.zeros(len(terms), dtype=np.float32)
    factors = rng.normal(0, 0.1, (len(terms), n_factors)).astype(np.float32)
    toxic_log_odds, clean_log_odds = (
        _log_odds(packed[labels == label], len(terms)) for label in (1, 0)
    )
    l1_penalties = (
        _WEIGHT_PENALTY / (0.1 + (toxic_log_odds - clean_log_odds) ** 2)
    ).astype(np.float32)
    optimizer = Adam([bias, weights, factors], _RATE, _N_STEPS)
    cumulative_weights = np.cumsum(sample_weights)
    for _ in range(_N_STEPS if len(terms) else 0):
        batch_idx = np.searchsorted(
            cumulative_weights, rng.random(_BATCH_ROWS) * cumulative_weights[-1]
        )
        features = np.unpackbits(packed[batch_idx], axis=1, count=len(terms)).astype(
            np.float32
        )
        damping = _pair_damping(np.bitwise_count(packed[batch_idx]).sum(axis=1)).astype(
            np.float32
        )
        factor_sums = features @ factors
        interactions = (
            (factor_sums**2).sum(axis=1) - features @ (factors**2).sum(axis=1)
        ) / 2
        errors = (
            _sigmoid(bias + features @ weights + interactions * damping)
            - labels[batch_idx]
        ).astype(np.float32) / len(batch_idx)
        damped_errors = errors * damping
        shrinkage = (
            2 * _FACTOR_PENALTY / len(labels) - (damped_errors @ features)[:, None]
        )
        factor_gradients = (
            features.T @ (factor_sums * damped_errors[:, None]) + factors * shrinkage
        )
        optimizer.step(
            [errors.sum(keepdims=True), errors @ features, factor_gradients],
            [0.0, l1_penalties / len(labels), 0.0],
        )
    return FactorizationMachine(terms, bias, weights, factors)


def _log_odds(packed: np.ndarray, n_terms: int) -> np.ndarray:
    doc_freq = np.unpackbits(packed, axis=1, count=n_terms).sum(axis=0)
    return np.log((doc_freq + 0.5) / (len(packed) - doc_freq + 0.5))


def _pair_damping(term_counts: np.ndarray) -> np.ndarray:
    """Return the scale factor for interactions, which grow quadratically and would otherwise dominate long texts."""
    return 1 / np.sqrt(np.maximum(term_counts, 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _stem_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and 30-bit hashes for each run of letters and its stems, ordered by word index."""
    code_points, word_idx = extract_letter_code_points(words)
    boundaries = np.flatnonzero(np.diff(code_points > 0)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            mix64(
                (positions << 21 | code_points[code_points > 0]).view(np.uint64)
            ).cumsum(),
        ]
    )
    run_idx, stem_idx = np.nonzero(lengths[:, None] >= (1, *STEM_LENGTHS))
    stem_lengths = np.array([0, *STEM_LENGTHS])[stem_idx]
    hash_sums = (
        prefix_sums[
            offsets[run_idx] + np.where(stem_lengths, stem_lengths, lengths[run_idx])
        ]
        - prefix_sums[offsets[run_idx]]
        + stem_lengths.view(np.uint64)
    )
    return word_idx[starts[run_idx]], (mix64(hash_sums) >> 34).astype(np.int32)


def _terms(
    words: Words, word_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row index, term) pairs. A term is ``2 * hash``; recurring terms also emit ``2 * hash + 1``."""
    hashes_by_word = group_by_row(hashes, word_idx, len(words.distinct))
    matched_positions = np.flatnonzero(
        hashes_by_word.value_lengths().to_numpy()[words.numbers]
    )
    matched_hashes = hashes_by_word.take(words.numbers[matched_positions])
    row_idx = np.repeat(
        np.arange(len(words.offsets) - 1),
        np.diff(np.searchsorted(matched_positions, words.offsets)),
    )
    occurrences = (
        row_idx[matched_hashes.value_parent_indices().to_numpy()] << 31
        | matched_hashes.flatten().to_numpy() << 1
    )
    pairs, counts = np.unique(occurrences, return_counts=True)
    is_recurring = (counts > 1) & (
        counts * RECURRING_EVERY >= np.diff(words.offsets)[pairs >> 31]
    )
    pairs = np.sort(np.concatenate([pairs, pairs[is_recurring] + 1]))
    return pairs >> 31, (pairs & (2**31 - 1)).astype(np.int32)


def _find_term_positions(
    term_lists: pa.ListArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``vocabulary`` index of each term, skipping out-of-vocabulary terms."""
    term_idx = (
        pc.index_in(term_lists.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    matched_positions = np.flatnonzero(term_idx >= 0)
    return (
        np.searchsorted(
            np.cumsum(term_lists.value_lengths()), matched_positions, side="right"
        ),
        term_idx[matched_positions],
    )
