"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

Each dimension is a term, and its postings are the weights of a shard's rows in id order. Once a query has ``k``
hits, the terms whose combined upper bounds cannot exceed the k-th best score are non-essential. Only the postings of
the essential terms are traversed. The others are probed, highest bound first, for just the rows that could still
enter the top ``k``. Each shard computes a local top ``k``, and the results are merged.

For a large table, a sample is searched first, and its hits set the initial thresholds for all remaining shards. These
shards then return a small multiple of ``k`` hits per query in total, rather than ``k`` hits each.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vitrine.functions.arrays import evaluate_once
from vitrine.functions.numbers import is_finite
from vitrine.llm.blocks import (
    ROWS_PER_BLOCK,
    Hits,
    Vectors,
    deduplicate_by_id,
    search_blocks,
)
from vitrine.operators.ordering import top_per_group
from vitrine.storage import stage

# The first pass samples one in this many rows. It is skipped if the sample would not fill a shard.
FIRST_PASS_SAMPLING_FACTOR = 8

# Postings are scanned in windows, each with its own score bounds. Early windows are small to set thresholds quickly.
_FIRST_WINDOW, _LONGEST_WINDOW = 64, 512
# Below this limit, scores, sums of bounds and their differences all fit in int64.
_INT64_SAFE_LIMIT = 2**62
# Shards clamp scores to this magnitude, so overflowing scores still sort beyond every score that fits in a long.
_INT64_OVERFLOW_VALUE = 2**64


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double to avoid overflow, or null if it is not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).when(
            is_finite(scaled), scaled
        )

    return F.transform(vector, quantize_component)


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    rows_per_shard: int = ROWS_PER_BLOCK,
    vec_id: str = "vec_id",
    weights: str = "weights",
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have an integer id and an array of signed ``weights``: integers, or whole numbers stored as doubles.
    Weights of any magnitude are scored and ranked exactly, and ties go to the smaller id. Only returned scores must
    fit in a long; an error is raised if one overflows.

    Rows with a null id, a null array, or a null or non-finite weight are dropped. Short and empty arrays are
    zero-padded. Duplicate corpus rows are separate candidates, while queries are deduplicated by id. Other columns
    are ignored. Empty inputs produce an empty result.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        is_integral = isinstance(df.schema[weights].dataType.elementType, IntegralType)
        element_type, is_valid = (
            ("bigint", F.isnotnull) if is_integral else ("double", is_finite)
        )
        vectors = df.select(
            F.col(vec_id).cast("bigint"),
            evaluate_once(F.col(weights).cast(f"array<{element_type}>")),
        )
        return vectors.toDF("id", "vector").filter(
            F.col("id").isNotNull() & F.forall("vector", is_valid)
        )

    corpus = select_valid_vectors(corpus)
    queries = select_valid_vectors(queries)
    n_rows = corpus.count()
    n_queries = queries.count()
    queries = deduplicate_by_id(queries)
    search = partial(search_shard, k=k, skip_own_id=skip_own_id)

    def search_subset(subset: DataFrame, size: int, query_df: DataFrame) -> DataFrame:
        # Hide the constant partition value from the optimizer, or it would distribute the shards by byte size.
        indexed, probes = (
            df.withColumn("partition", evaluate_once(F.lit(0)))
            for df in (subset, query_df)
        )
        return search_blocks(
            indexed, [size], probes, n_queries, search, "decimal(20)", k, rows_per_shard
        )

    n_sampled = n_rows // FIRST_PASS_SAMPLING_FACTOR
    in_sample = F.pmod(F.hash("id"), F.lit(FIRST_PASS_SAMPLING_FACTOR)) == 0
    if n_sampled < rows_per_shard:
        hits = search_subset(corpus, n_rows, queries)
    else:
        sample_hits = stage(
            search_subset(corpus.filter(in_sample), n_sampled, queries), "first-hits"
        )
        min_score = F.array_compact(F.array(F.col("score").try_cast("bigint")))
        min_scores = sample_hits.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), min_score.alias("tags")
        )
        remaining_hits = search_subset(
            corpus.filter(~in_sample),
            n_rows - n_sampled,
            queries.join(min_scores, "id", "left"),
        )
        hits = top_per_group(
            sample_hits.union(remaining_hits),
            ["query_id"],
            [F.desc("score"), "vec_id"],
            k,
        )
    overflow = F.raise_error(
        F.format_string(
            "the score of %d for query %d fits no long", "vec_id", "query_id"
        )
    )
    return hits.withColumn(
        "score", F.coalesce(F.col("score").try_cast("bigint"), overflow)
    )


def search_shard(queries: Vectors, shard: Vectors, k: int, skip_own_id: bool) -> Hits:
    """Return the top ``k`` rows of one shard for each query. A query's tag, if present, is its minimum score."""
    score_bound = (
        _max_magnitude(queries.matrix)
        * _max_magnitude(shard.matrix)
        * shard.matrix.shape[1]
    )
    dtype = np.int64 if score_bound < _INT64_SAFE_LIMIT else object
    as_integers = (
        np.frompyfunc(int, 1, 1)
        if dtype is object
        else partial(np.ascontiguousarray, dtype=dtype)
    )
    weights = as_integers(queries.matrix)
    postings = as_integers(shard.matrix.T)
    top_hits = Hits(*np.empty((3, 0), dtype=np.int64))
    thresholds = np.full(len(queries.ids), -score_bound - 1, dtype=dtype)
    if queries.tags is not None:
        min_scores = queries.tags.flatten().to_numpy().astype(dtype)
        thresholds[queries.tags.value_parent_indices().to_numpy()] = (
            min_scores.clip(-score_bound, score_bound + 1) - 1
        )
    start = 0
    while start < len(shard.ids):
        end = start + min(max(start, _FIRST_WINDOW), _LONGEST_WINDOW)
        # Rows are sorted by id, so later rows lose ties and must strictly exceed the threshold.
        query, row, score = find_hits_above_threshold(
            weights, postings[:, start:end], thresholds
        )
        window_hits = Hits(query, row + start, score)
        eligible = (
            queries.ids[query] != shard.ids[window_hits.row]
            if skip_own_id
            else slice(None)
        )
        top_hits = Hits(
            *(
                np.concatenate([old, new[eligible]])
                for old, new in zip(top_hits, window_hits)
            )
        ).best(k)

        n_hits = np.bincount(top_hits.query, minlength=len(thresholds))
        thresholds[n_hits == k] = top_hits.score[np.cumsum(n_hits)[n_hits == k] - 1]
        start = end
    return (
        top_hits._replace(
            score=top_hits.score.clip(-_INT64_OVERFLOW_VALUE, _INT64_OVERFLOW_VALUE)
        )
        if dtype is object
        else top_hits
    )


def split_terms(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each query's terms by ascending upper bound, the bounds' prefix sums, and the non-essential term count."""
    bounds = np.maximum(
        weights * postings.max(axis=1, initial=0),
        weights * postings.min(axis=1, initial=0),
    )
    terms = np.argsort(bounds, axis=1)
    cumulative_bounds = np.cumulative_sum(
        np.take_along_axis(bounds, terms, axis=1), axis=1, include_initial=True
    )
    return (
        terms,
        cumulative_bounds,
        (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1),
    )


def find_hits_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> Hits:
    """Return the rows in a window of ``postings`` that score above each query's threshold."""
    terms, cumulative_bounds, n_non_essential = split_terms(
        weights, postings, thresholds
    )
    is_essential = (np.argsort(terms, axis=1) >= n_non_essential[:, None]) & (
        weights != 0
    )

    min_dtype = np.min_scalar_type(
        -_max_magnitude(np.abs(weights).sum(axis=1)) * _max_magnitude(postings) - 1
    )
    weights = weights.astype(min_dtype)
    postings = postings.astype(min_dtype, order="C")
    partial_scores = np.zeros((len(weights), postings.shape[1]), dtype=min_dtype)
    for query_mask, term_weights, term_postings in zip(
        is_essential.T, weights.T, postings
    ):
        partial_scores[query_mask] += term_weights[query_mask, None] * term_postings

    query_indices = np.arange(len(weights))
    partial_thresholds = thresholds[:, None] - cumulative_bounds
    query, row = np.nonzero(
        partial_scores > partial_thresholds[query_indices, n_non_essential, None]
    )
    score = partial_scores[query, row]
    for n_probed in range(1, n_non_essential.max() + 1):
        # All candidate rows of a query probe the same term, so per-term values are looked up only once.
        n_remaining = np.maximum(n_non_essential - n_probed, 0)
        term = terms[query_indices, n_remaining]
        weight = weights[query_indices, term] * (n_probed <= n_non_essential)
        score += weight.take(query) * postings.take(
            (term * postings.shape[1]).take(query) + row
        )
        competitive = np.flatnonzero(
            score > partial_thresholds[query_indices, n_remaining].take(query)
        )
        query = query.take(competitive)
        row = row.take(competitive)
        score = score.take(competitive)
    return Hits(query, row, score.astype(thresholds.dtype))


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0)))
