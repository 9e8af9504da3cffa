"""Queries that run each operator on its full input table in ``data_dir`` with default settings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    chunk_reuse,
    language,
    maxscore,
    packing,
    pseudonyms,
    sharding,
    simhash,
    toxicity,
    unigram,
)
from vitrine.llm.learned_index import LearnedIndex
from vitrine.llm.vocabularies import tokenizer_path
from vitrine.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
SECRET_VARIABLE = "VITRINE_PSEUDONYM_SECRET"
N_HITS = 20
N_SHARDS = 16
QUERY_SAMPLE_INTERVAL = 20

_log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def get_pseudonym_secret() -> str:
    """Read the secret from the ``SECRET_VARIABLE`` env var, falling back to a public one suitable only for testing."""
    if secret := os.environ.get(SECRET_VARIABLE):
        return secret
    _log.warning("%s is not set, so anybody can undo these pseudonyms", SECRET_VARIABLE)
    return "public trial secret"


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours of every 20th embedding with a learned index, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return LearnedIndex.build(vectors).search(
        _select_query_vectors(vectors), N_HITS, skip_own_id=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    chunks = packing.decompose(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_BPE_FILE)
    )
    bucketed = packing.assign_buckets(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
    offset = F.lit(0).cast("bigint").alias("offset")
    return bucketed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_no",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k other vectors by inner product for every 20th embedding, quantized in steps of 1/64."""
    weights = maxscore.quantize(F.col("embedding"), 64)
    vectors = read_table(spark, data_dir, "embeddings").withColumn("weights", weights)
    return maxscore.top_k(
        vectors, _select_query_vectors(vectors), N_HITS, skip_own_id=True
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.octet_length(text_bytes) + 1).cast("bigint")
    docs = read_table(spark, data_dir, "documents")
    metadata = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.with_shard(metadata, N_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    docs = read_table(spark, data_dir, "documents")
    return unigram.with_token_count(docs, tokenizer_path(PIECES_FILE)).select(
        "doc_id", "n_tokens"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return chunk_reuse.encode_documents(
        docs, tokenizer_path(BYTE_BPE_FILE), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "n_reused_bytes",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of replacements."""
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret()
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pii_kinds").alias("n_pseudonyms")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters fitted without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    filters = language.fit_languages(docs.filter(~is_held_out()))
    return language.with_language(docs, filters).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
