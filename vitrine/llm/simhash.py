"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code blocking keys.

Fingerprints are deduplicated first. Those that share a blocking key become candidate pairs and are verified by
Hamming distance. No pair within the threshold is missed, and only enough edges to connect each group are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import golay
from vitrine.llm.components import LINKS_SCHEMA, UnionFind, connected_components
from vitrine.llm.rows import pack_row, unpack_row
from vitrine.llm.texts import make_sliced_udf
from vitrine.operators.ordering import top_per_group
from vitrine.operators.skew import (
    find_hot_keys,
    join_lookup,
    get_shuffle_partitions,
    repartition_if_small,
)
from vitrine.session import ship_package
from vitrine.storage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
ROWS_PER_BLOCK = 512

_HASHES_PER_BATCH = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.

    Null and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if all ids in the group are.
    Other columns are ignored, and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    hashed = repartition_if_small(docs).select(
        F.col(doc_id).alias("member"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    hashed = stage(hashed, "fingerprints")
    grouped = join_lookup(
        hashed,
        _find_group_representatives(hashed, max_distance),
        ["fingerprint"],
        salt_by=["member"],
    )
    return grouped.select(
        F.col("member").alias("doc_id"),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the text, then
    arbitrarily. Null and blank texts form one group.
    """
    ship_package(docs.sparkSession)
    member = F.struct(
        F.isnull(doc_id).alias("lacks_id"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
    )
    hashed = repartition_if_small(docs).select(
        member.alias("member"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    hashed = stage(hashed, "fingerprints")
    representatives = (
        _find_group_representatives(hashed, max_distance)
        .filter("holds_first")
        .select(F.col("first").alias("member"))
    )
    # Match the join key types to avoid an implicit cast, so the window and the join can share a shuffle.
    packed = pack_row(
        docs, member=member.cast(representatives.schema["member"].dataType)
    )
    deduplicate = partial(top_per_group, keys=["member"], order=["member"], k=1)
    if find_hot_keys(hashed, ["member"]).isEmpty():
        return unpack_row(
            deduplicate(packed.join(representatives, "member", "left_semi"))
        )
    # Salting cannot separate identical rows. Apply the window first so each task deduplicates before the shuffle.
    return unpack_row(deduplicate(packed).join(representatives, "member", "left_semi"))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words
    joined by spaces, or all words if there are fewer. Repeated shingles count once per occurrence.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    return make_sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text_bytes)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return enough edges to connect all pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    A hot key with more than ``rows_per_block`` fingerprints is split into blocks, and each pair of blocks is compared
    in its own tile. No candidates are dropped, and no task holds more than two blocks of a key at a time.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {golay.MAX_DISTANCE}, not {max_distance}"
        )
    ship_package(fingerprints.sparkSession)
    # Repartition because file splits are too coarse: each fingerprint is small on disk but expands to dozens of rows.
    fingerprints = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    keyed = fingerprints.mapInArrow(
        partial(_generate_blocking_keys, max_distance=max_distance),
        "key bigint, fingerprint bigint",
    )
    block_counts = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / rows_per_block).alias("n_blocks")
    )
    hot_keys = stage(block_counts.filter(F.col("n_blocks") > 1), "crowded-keys")

    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    tiled = (
        join_lookup(keyed, hot_keys, ["key"], salt_by=["fingerprint"], how="left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            F.xxhash64(
                "key", F.least(block_id, "other"), F.greatest(block_id, "other")
            ).alias("tile"),
            "fingerprint",
        )
    )
    sorted_by_tile = tiled.repartition("tile").sortWithinPartitions("tile")
    return sorted_by_tile.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), LINKS_SCHEMA
    )


def _find_group_representatives(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the smallest member of its group.

    ``holds_first`` flags that member's own fingerprint.
    """
    distinct = stage(
        hashed.groupBy("fingerprint").agg(F.min("member").alias("member")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("parent", "fingerprint")
    )
    groups = with_root.groupBy("root").agg(
        F.min("member").alias("first"), F.count("*").alias("n")
    )
    groups = stage(groups.filter(F.col("n") > 1).drop("n"), "groups")
    representative = F.coalesce("first", "member")
    labelled = join_lookup(
        with_root, groups, ["root"], salt_by=["fingerprint"], how="left"
    )
    return labelled.select(
        "fingerprint",
        representative.alias("first"),
        (representative == F.col("member")).alias("holds_first"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), dtype=np.int64)
    for votes, text in zip(bit_votes, texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        votes -= len(hashes)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            ).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64)
    return pa.array(np.packbits(bit_votes > 0).view("<i8"))


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        indices, keys = golay.fuzzy_keys(fingerprints, max_distance)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[indices]})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check each row's Hamming distance to the preceding rows in its tile, which may span multiple batches."""
    tiles = fingerprints = np.empty(0, dtype=np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        n_preceding = np.arange(len(tiles)) - np.searchsorted(tiles, tiles)
        union_find = UnionFind(fingerprints)
        indices = np.arange(len(tiles) - len(batch), len(tiles))
        for lag in range(1, n_preceding.max() + 1):
            indices = indices[n_preceding[indices] >= lag]
            distances = np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices - lag]).view(np.uint64)
            )
            matches = indices[distances <= max_distance]
            union_find.join(matches, matches - lag)
        yield union_find.links()
        tiles = tiles[-1 - n_preceding[-1] :]
        fingerprints = fingerprints[-1 - n_preceding[-1] :]
