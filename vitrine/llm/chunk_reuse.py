"""BPE encoding and decoding, with passages shared across documents encoded only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears. Each shared chunk
is encoded by one owner document, and the others reuse its token ids. A chunk boundary may fall inside a token, so
the text around each boundary is re-encoded, up to the nearest position on either side where the chunk tokens are
guaranteed to match those of the full text.

Texts are compressed and shuffled once. Otherwise only digests and the token ids of shared chunks are shuffled.
Documents containing a very common chunk are spread across tasks to limit skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.floods import salt_hot_keys
from vitrine.llm.texts import (
    as_binary,
    flat,
    group_by_row,
    mix64,
    sizes_to_offsets,
    to_valid_utf8,
    make_sliced_udf,
    iter_slices,
)
from vitrine.llm.vocabularies import (
    TOKEN_ID,
    ByteBpe,
    byte_bpe,
    read_byte_bpe,
    find_word_boundaries,
)
from vitrine.operators.skew import (
    find_hot_keys_from_counts,
    join_lookup,
    get_shuffle_partitions,
    repartition_if_small,
)
from vitrine.session import ship_package
from vitrine.storage import stage

CHUNK_BYTES = 256
REPEATS_PER_TASK = 1000

# Rolling hash width in bits. Each byte shifts the hash by one bit, so this is also the window size in bytes.
_WINDOW = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def encode_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``n_reused_bytes``.

    ``token_ids`` are little-endian unsigned 32-bit integers, identical to the tokenizers library's output
    for the full text without adding special tokens. ``n_reused_bytes`` counts the bytes covered by shared
    chunks, whose mean length is about ``chunk_bytes``. ``decode`` adds the same column as ``with_decoded``
    without a second Python worker per task.

    Null or empty texts have no tokens, and long texts are never truncated. Rows with null or duplicate ids
    are encoded normally, and more than ``REPEATS_PER_TASK`` duplicates of a row are spread across all tasks.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 2 * _WINDOW <= chunk_bytes <= 2**_WINDOW:
        raise ValueError(
            f"chunk_bytes must be from {2 * _WINDOW} to {2**_WINDOW}, not {chunk_bytes}"
        )
    ship_package(docs_df.sparkSession)
    settings = {"definition": read_byte_bpe(tokenizer_file), "chunk_bytes": chunk_bytes}
    keyed_df = docs_df.select(
        F.col(id_col).alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )
    keyed_df = repartition_if_small(
        salt_hot_keys(
            keyed_df.withColumn("row_key", F.xxhash64("doc_id")),
            "row_key",
            REPEATS_PER_TASK,
        )
    )
    # This key distinguishes copies of a text. Collisions are harmless: the rows just receive extra candidate chunks.
    keyed_df = keyed_df.withColumn("row_key", F.xxhash64("row_key", "text"))

    digests = make_sliced_udf(
        partial(_compute_chunk_digests, chunk_bytes=chunk_bytes), "array<bigint>"
    )(F.col("text"))
    chunk_refs_df = stage(
        keyed_df.select(
            "row_key", F.explode(F.array_distinct(digests)).alias("digest")
        ),
        "chunk-uses",
    )
    owners_df = chunk_refs_df.groupBy("digest").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("n_uses")
    )
    owners_df = stage(owners_df.filter(F.col("n_uses") > 1), "chunk-owners")
    owned_digests_df = owners_df.groupBy("row_key").agg(
        F.collect_list("digest").alias("owned")
    )

    # Both joins on row_key reuse this shuffle.
    partitioned_df = keyed_df.select(
        "row_key",
        "doc_id",
        F.octet_length("text").alias("size"),
        make_sliced_udf(_compress, "binary")("text").alias("text"),
    ).repartition(get_shuffle_partitions(docs_df.sparkSession), "row_key")
    shared_chunks_df = partitioned_df.join(owned_digests_df, "row_key").mapInArrow(
        partial(_encode_owned_chunks, **settings), "digest bigint, ids binary"
    )
    matches_df = join_lookup(
        chunk_refs_df,
        shared_chunks_df,
        ["digest"],
        salt_by=["row_key"],
        hot=find_hot_keys_from_counts(owners_df, ["digest"], "n_uses"),
    )
    candidates_df = matches_df.groupBy("row_key").agg(
        F.collect_set("ids").alias("offered")
    )

    schema = StructType().add("doc_id", keyed_df.schema["doc_id"].dataType)
    schema = (
        schema.add("n_tokens", "long")
        .add("token_ids", "binary")
        .add("n_reused_bytes", "long")
    )
    if decode:
        schema = schema.add("decoded", "string")
    return partitioned_df.join(candidates_df, "row_key", "left").mapInArrow(
        partial(_assemble_documents, decode=decode, **settings), schema
    )


def with_decoded(
    df: DataFrame, tokenizer_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, adding or replacing the ``decoded`` column.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 sequences become U+FFFD.
    Null ids decode to an empty string.
    """
    ship_package(df.sparkSession)
    decode = make_sliced_udf(
        partial(_decode, definition=read_byte_bpe(tokenizer_file)), "string"
    )
    return df.withColumn("decoded", decode(F.coalesce(token_ids, F.lit(b""))))


class Chunks(NamedTuple):
    """A batch of texts stored as a flat byte array, with text offsets and chunk offsets."""

    data: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> Chunks:
        """Split texts at character boundaries where the hash of the last ``_WINDOW`` bytes is below a threshold."""
        data, text_offsets = flat(texts)
        rolling_hash = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8):
            rolling_hash[shift:] += rolling_hash[:-shift] << shift
        boundaries = np.flatnonzero(rolling_hash < 2**_WINDOW // chunk_bytes)
        boundaries = boundaries[data[boundaries] & 0xC0 != 0x80]
        text_starts = text_offsets[
            np.searchsorted(text_offsets, boundaries, side="right") - 1
        ]
        boundaries = boundaries[boundaries - text_starts >= _WINDOW]
        # Enforce a minimum spacing; periodic text could otherwise be split at every other byte.
        boundaries = boundaries[np.diff(boundaries, prepend=0) >= _WINDOW]
        return cls(data, text_offsets, np.union1d(boundaries, text_offsets))

    def contents(self) -> pa.BinaryArray:
        return as_binary(self.data, self.offsets)

    def digests(self) -> np.ndarray:
        contents = self.contents().to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        )


def repair_chunk_boundaries(
    tokenizer: ByteBpe, chunks: Chunks, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert concatenated chunk ``ids`` to per-text token ids and offsets, re-encoding words split across chunks."""
    word_bounds = find_word_boundaries(chunks.data, chunks.text_offsets)
    word_indices = np.searchsorted(word_bounds, chunks.offsets, side="right") - 1
    split_words = np.unique(word_indices[word_bounds[word_indices] != chunks.offsets])
    reencoded_ids = as_binary(
        *tokenizer.encode(*flat(as_binary(chunks.data, word_bounds).take(split_words)))
    )

    # Each segment is either one split word or a span whose chunk token ids are already correct.
    segment_bounds = np.unique(
        np.concatenate(
            [
                chunks.text_offsets,
                word_bounds[split_words],
                word_bounds[split_words + 1],
            ]
        )
    )
    segments = as_binary(
        ids,
        np.searchsorted(sizes_to_offsets(tokenizer.token_sizes[ids]), segment_bounds),
    )
    is_split = np.isin(
        segment_bounds[:-1], word_bounds[split_words], assume_unique=True
    )
    ids, offsets = flat(
        pc.replace_with_mask(segments, pa.array(is_split), reencoded_ids), TOKEN_ID
    )
    return ids, offsets[np.searchsorted(segment_bounds, chunks.text_offsets)]


def _compute_chunk_digests(texts: pa.Array, chunk_bytes: int) -> pa.ListArray:
    chunks = Chunks.of(texts, chunk_bytes)
    text_indices = (
        np.searchsorted(chunks.text_offsets, chunks.offsets[:-1], side="right") - 1
    )
    return group_by_row(chunks.digests(), text_indices, len(texts))


def _compress(texts: pa.Array) -> pa.BinaryArray:
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            texts.cast(pa.binary()).to_pylist(),
        ),
        pa.binary(),
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in iter_slices(batch["size"]):
            texts = pa.array(
                map(decompress, batch["text"][row_slice].to_pylist()), pa.binary()
            )
            yield batch[row_slice], Chunks.of(texts, chunk_bytes)


def _encode_owned_chunks(
    batches: Iterator[pa.RecordBatch], definition: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch, chunks in _chunk_batches(batches, chunk_bytes):
        digests, first_indices, _ = np.intersect1d(
            chunks.digests(), batch["owned"].flatten(), return_indices=True
        )
        tokenizer = byte_bpe(definition)
        ids, offsets = tokenizer.encode(*flat(chunks.contents().take(first_indices)))
        yield pa.record_batch(
            {
                "digest": digests,
                "ids": as_binary(ids.astype(tokenizer.narrowest_id), offsets),
            }
        )


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], definition: str, chunk_bytes: int, decode: bool
) -> Iterator[pa.RecordBatch]:
    for batch, chunks in _chunk_batches(batches, chunk_bytes):
        tokenizer = byte_bpe(definition)
        contents = chunks.contents()
        # Match candidates by their decoded bytes so that digest collisions cannot affect the result.
        candidate_ids, candidate_offsets = flat(
            batch["offered"].flatten(), tokenizer.narrowest_id
        )
        match_indices = pc.index_in(
            contents, tokenizer.decode(candidate_ids, candidate_offsets)
        )
        reused_ids = as_binary(candidate_ids.astype(TOKEN_ID), candidate_offsets).take(
            match_indices
        )
        new_ids = as_binary(
            *tokenizer.encode(*flat(contents.filter(reused_ids.is_null())))
        )
        chunk_token_ids, _ = flat(
            pc.replace_with_mask(reused_ids, reused_ids.is_null(), new_ids), TOKEN_ID
        )

        ids, offsets = repair_chunk_boundaries(tokenizer, chunks, chunk_token_ids)
        cumulative_reused_bytes = sizes_to_offsets(
            np.diff(chunks.offsets) * np.asarray(reused_ids.is_valid())
        )
        n_reused_bytes = np.diff(
            cumulative_reused_bytes[
                np.searchsorted(chunks.offsets, chunks.text_offsets)
            ]
        )
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            as_binary(ids, offsets),
            n_reused_bytes,
        ]
        encoded = pa.record_batch(
            columns, ["doc_id", "n_tokens", "token_ids", "n_reused_bytes"]
        )
        yield (
            encoded.append_column("decoded", _decode(encoded["token_ids"], definition))
            if decode
            else encoded
        )


def _decode(token_ids: pa.Array, definition: str) -> pa.StringArray:
    decoded = byte_bpe(definition).decode(*flat(token_ids, TOKEN_ID))
    try:
        return decoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [data.decode(errors="replace") for data in decoded.to_pylist()], pa.string()
        )
