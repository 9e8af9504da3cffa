"""Training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is split into maximum-length chunks, and the remainder by the binary representation of its length. Each
chunk is its own sequence, so sequences never cross document boundaries or need padding. Sequences of the same length
form a bucket, and a batch draws a fixed number of tokens from one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.floods import salt_hot_keys
from vitrine.llm.rows import pack_row, unpack_row
from vitrine.llm.texts import (
    as_binary,
    flat,
    sizes_to_offsets,
    to_valid_utf8,
    iter_slices,
)
from vitrine.llm.vocabularies import byte_bpe, read_byte_bpe
from vitrine.operators.ordering import with_running_total
from vitrine.operators.skew import get_shuffle_partitions, repartition_if_small
from vitrine.session import ship_package
from vitrine.storage import stage

MAX_LENGTH = 1024
EOS_TOKEN_ID = 0
TOKENS_PER_BATCH = 2**19
MAX_CONSECUTIVE = 10_000

# Number of low bits in a sequence id reserved for the bucket.
_BUCKET_BITS = 5


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = MAX_LENGTH,
    tokens_per_batch: int = TOKENS_PER_BATCH,
) -> DataFrame:
    """Build training sequences from ``docs`` by applying ``decompose`` and then ``assign_buckets``."""
    return assign_buckets(decompose(docs, tokenizer_file, max_length), tokens_per_batch)


def decompose(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = MAX_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents into one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``.

    Each document is tokenized with byte-level BPE and terminated by ``end_id``. Every token belongs to exactly one
    chunk, and longer chunks come first. ``token_ids`` are little-endian unsigned 32-bit integers. Chunking needs no
    shuffle.

    Null or empty text yields one chunk containing ``end_id``, and long text is never truncated. Rows with null or
    duplicate ids are processed like any other. Other columns are ignored, and empty input produces an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    ship_package(docs.sparkSession)
    texts = repartition_if_small(
        docs.select(F.col(doc_id).alias("doc_id"), to_valid_utf8(text).alias("text"))
    )
    schema = StructType().add("doc_id", texts.schema["doc_id"].dataType)
    schema = (
        schema.add("start", "long")
        .add("length", "long")
        .add("doc_tokens", "long")
        .add("token_ids", "binary")
    )
    split_docs = partial(
        _tokenize_and_split,
        definition=read_byte_bpe(tokenizer_file),
        max_length=max_length,
        end_id=end_id,
    )
    return texts.mapInArrow(split_docs, schema)


def assign_buckets(
    chunks: DataFrame,
    tokens_per_batch: int = TOKENS_PER_BATCH,
    seed: int = 0,
    max_in_a_row: int = MAX_CONSECUTIVE,
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id``, ``bucket``, ``position`` and ``batch_no``.

    ``bucket`` is log2 of the length. ``position`` is the zero-based index within the bucket, in a random order
    determined by ``seed``. ``batch_no`` numbers the bucket's batches of ``tokens_per_batch`` tokens; only the last
    can be partial. Chunks with the same ``doc_id``, ``start`` and ``doc_tokens`` get consecutive positions in
    arbitrary order, but groups larger than ``max_in_a_row`` are salted to spread them across the bucket.

    Positions are computed in blocks, so the maximum-length bucket is distributed over all tasks.
    """
    if tokens_per_batch < 1 or tokens_per_batch.bit_count() != 1:
        raise ValueError(
            f"tokens_per_batch must be a power of two, not {tokens_per_batch}"
        )
    keyed = pack_row(
        stage(chunks, "pieces"),
        bucket=F.bit_count(F.col("length") - 1),
        draw=F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens"),
    )
    keyed = salt_hot_keys(keyed, "draw", max_in_a_row)
    block_bits = 64 - (8 * get_shuffle_partitions(chunks.sparkSession)).bit_length()
    order_by = ["draw", "row.doc_id", "row.start"]
    counted = with_running_total(
        keyed, "count", F.lit(1), ["bucket"], order_by, block_bits=block_bits
    )
    numbered = counted.withColumn("position", F.col("count") - 1).withColumns(
        {
            "sequence_id": F.shiftleft("position", _BUCKET_BITS) + F.col("bucket"),
            "batch_no": F.shiftright(
                F.col("position") * F.col("row.length"),
                tokens_per_batch.bit_length() - 1,
            ),
        }
    )
    return unpack_row(numbered, "sequence_id", "bucket", "position", "batch_no")


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: str, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    lengths = max_length >> np.arange(max_length.bit_length())
    for batch in batches:
        for row_slice in iter_slices(pc.binary_length(batch["text"])):
            token_ids, offsets = byte_bpe(definition).encode(
                *flat(batch["text"][row_slice])
            )
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1

            n_chunks = doc_tokens[:, None] // lengths
            n_chunks[:, 1:] &= 1
            doc_idx, length_idx = np.divmod(
                np.repeat(np.arange(n_chunks.size), n_chunks.ravel()), len(lengths)
            )
            chunk_offsets = sizes_to_offsets(lengths[length_idx])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "start": chunk_offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_idx],
                    "length": lengths[length_idx],
                    "doc_tokens": doc_tokens[doc_idx],
                    "token_ids": as_binary(token_ids, chunk_offsets),
                }
            )
