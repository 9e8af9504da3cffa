"""A sentiment classifier trained on manually labelled posts.

The model is naive Bayes over binary unigram and bigram features (Wang and Manning, ACL 2012);
bigrams capture negation in any language. Training is a single aggregation. Features are hashed into
``N_FEATURES`` buckets, so the model has a fixed size and can be broadcast regardless of training set size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arrays import let, evaluate_once
from vitrine.functions.text import has_text, lower
from vitrine.sources.tables import write_table

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
N_FEATURES = 2**18
# Texts are hashed into this many buckets, which are then assigned to cross-validation folds.
N_HASH_BUCKETS = 1024

# Every text has this extra feature, so its counts equal the sizes of the two classes.
_BIAS_FEATURE = N_FEATURES
_WORD_OR_SYMBOL = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_COUNTS_SCHEMA = "feature int, n_positive bigint, n_negative bigint"


@dataclass(frozen=True)
class SentimentModel:
    """A naive Bayes model with one weight per feature. Positive weights favour the positive label."""

    weights: np.ndarray

    @classmethod
    def fit(cls, posts: DataFrame, model_dir: str) -> SentimentModel:
        """Fit a model on the labelled posts and save it to ``model_dir``."""
        return cls(
            _compute_weights(
                write_table(
                    _feature_counts(filter_labelled(posts)), model_dir, "model"
                ).toArrow()
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SentimentModel:
        """Load the model saved in ``model_dir``."""
        return cls(
            _compute_weights(
                spark.read.schema(_COUNTS_SCHEMA)
                .parquet(f"{model_dir}/model")
                .toArrow()
            )
        )

    def with_label(self, posts: DataFrame) -> DataFrame:
        """Add the predicted ``label`` for ``feedback``, null if the text is blank. Supports streaming."""
        return _with_prediction(posts, "label", self.weights[None, :], F.lit(0))


def filter_labelled(posts: DataFrame) -> DataFrame:
    """Return the posts with non-blank text and a valid ``sentiment`` label."""
    return posts.filter(
        F.col("sentiment").isin(POSITIVE, NEGATIVE) & has_text(F.col("feedback"))
    )


def cross_validate(posts: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return the labelled posts with their ``fold`` and out-of-fold ``predicted`` label.

    Identical texts share a fold to prevent train/test leakage. Counts are additive, so a single
    aggregation by fold fits all the models.
    """
    if not 2 <= n_folds <= 20:
        raise ValueError(f"the number of folds must be from 2 to 20, not {n_folds}")
    posts_with_fold = _with_fold(filter_labelled(posts), n_folds)
    counts = _feature_counts(posts_with_fold, "fold").toArrow()
    weights = np.stack(
        [
            _compute_weights(counts.filter(pc.field("fold") != fold))
            for fold in range(n_folds)
        ]
    )
    return _with_prediction(posts_with_fold, "predicted", weights, F.col("fold"))


def _with_fold(posts: DataFrame, n_folds: int) -> DataFrame:
    """Assign hash buckets, largest first, to the smallest fold so that frequent texts do not skew fold sizes."""
    bucket = F.pmod(F.xxhash64("feedback"), F.lit(N_HASH_BUCKETS)).cast("int")
    bucket_to_fold = [0] * N_HASH_BUCKETS
    fold_sizes = [0] * n_folds
    for bucket_size, bucket_id in sorted(
        posts.groupBy(bucket.alias("lot")).count().select("count", "lot").collect(),
        reverse=True,
    ):
        bucket_to_fold[bucket_id] = fold_sizes.index(min(fold_sizes))
        fold_sizes[bucket_to_fold[bucket_id]] += bucket_size
    return posts.withColumn(
        "fold", F.from_json(F.lit(str(bucket_to_fold)), "array<int>")[bucket]
    )


def _extract_features(text: Column) -> Column:
    def hash_ngrams(tokens: Column) -> Column:
        unigrams = F.transform(
            tokens, lambda token: F.pmod(F.hash(token), F.lit(N_FEATURES))
        )
        bigrams = F.transform(
            tokens,
            lambda token, i: F.pmod(
                F.hash(token, F.get(tokens, i + 1)), F.lit(N_FEATURES)
            ),
        )
        return F.array_distinct(
            F.concat(unigrams, bigrams, F.array(F.lit(_BIAS_FEATURE)))
        )

    return let(
        F.regexp_extract_all(lower(text), F.lit(_WORD_OR_SYMBOL), 0), hash_ngrams
    )


def _feature_counts(posts: DataFrame, *keys: str) -> DataFrame:
    is_positive = F.col("is_positive")
    return (
        posts.withColumn("is_positive", F.col("sentiment") == POSITIVE)
        .withColumn("feature", F.explode(_extract_features(F.col("feedback"))))
        .groupBy(*keys, "feature")
        .agg(
            F.count_if(is_positive).alias("n_positive"),
            F.count_if(~is_positive).alias("n_negative"),
        )
    )


def _compute_weights(counts: pa.Table) -> np.ndarray:
    """Compute smoothed log-count ratios. Unseen features get zero weight."""
    positive_counts, negative_counts = (
        np.bincount(
            counts["feature"].to_numpy(), counts[col_name].to_numpy(), N_FEATURES + 1
        )
        + 1.0
        for col_name in ("n_positive", "n_negative")
    )
    weights = np.log(positive_counts / negative_counts)
    seen_features = np.flatnonzero((positive_counts + negative_counts)[:N_FEATURES] > 2)
    if len(seen_features):
        weights[seen_features] -= np.log(
            positive_counts[seen_features].sum() / negative_counts[seen_features].sum()
        )
    return weights


def _with_prediction(
    posts: DataFrame, output_col: str, weights: np.ndarray, model_index: Column
) -> DataFrame:
    """Add the predicted label for ``feedback`` as ``output_col``, using row ``model_index`` of ``weights``."""
    broadcast_weights = posts.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("boolean")
    def is_positive(features: pa.Array, model_indices: pa.Array) -> pa.Array:
        post_indices = pc.list_parent_indices(features).to_numpy()
        feature_weights = broadcast_weights.value[
            model_indices.to_numpy()[post_indices], pc.list_flatten(features).to_numpy()
        ]
        return pa.array(np.bincount(post_indices, feature_weights, len(features)) >= 0)

    text = F.col("feedback")
    label = F.when(
        has_text(text),
        F.when(is_positive("_features", model_index), POSITIVE).otherwise(NEGATIVE),
    )
    return (
        posts.withColumn("_features", evaluate_once(_extract_features(text)))
        .withColumn(output_col, label)
        .drop("_features")
    )
