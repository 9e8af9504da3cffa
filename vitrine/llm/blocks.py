"""Blockwise vector search with a top-k merge per query.

Indexed vectors are shuffled once, into blocks of bounded size. Queries are grouped into batches, and each batch
is joined to the blocks of the partition it probes. Tasks never materialize one row per vector pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitrine.llm.floods import salt_hot_keys
from vitrine.llm.texts import group_by_row
from vitrine.operators.ordering import top_per_group
from vitrine.operators.skew import get_shuffle_partitions
from vitrine.session import ship_package

ROWS_PER_BLOCK = 4096
QUERIES_PER_BATCH = 512

# A query's hits from this many blocks of each partition are merged before the final ranking.
_BLOCKS_PER_MERGE = 16


class Vectors(NamedTuple):
    """A matrix with one vector per row, sorted by ascending id, and an optional list of ``tags`` per vector."""

    ids: np.ndarray
    matrix: np.ndarray
    tags: pa.ListArray | None = None


class Hits(NamedTuple):
    """Search hits as parallel arrays of query index, block row index and score."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> Hits:
        """Return the top ``k`` hits per query, sorted by query and rank. Ties go to the lower row index."""
        order = np.lexsort((self.row, -self.score, self.query))
        query = self.query[order]
        top_indices = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return Hits(*(column[top_indices] for column in self))


def as_matrix(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim`` (by default, the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_length = lengths.max(initial=0)
    matrix = np.zeros((len(vectors), max(max_length, dim or 0)), dtype=values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def deduplicate_by_id(queries_df: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the lexicographically smallest ``vector``."""
    return queries_df.groupBy("id").agg(F.min("vector").alias("vector"))


def search_blocks(
    indexed_df: DataFrame,
    partition_sizes: Sequence[int],
    probes_df: DataFrame,
    n_queries: int,
    search: Callable[[Vectors, Vectors], Hits],
    score_type: str,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``indexed_df`` and ``probes_df`` have ``id``, ``vector`` and ``partition`` columns; a query's ``partition`` is
    the one to probe. ``search`` returns the top hits for a query batch within a block. Ties go to the smaller id.
    Rows are assigned to blocks by id hash, so large partitions and heavily duplicated vectors or ids are spread
    across tasks. If either DataFrame has a ``tags`` column, it is passed to ``search``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = indexed_df.sparkSession
    ship_package(spark)
    n_blocks = F.lit(
        [max(1, math.ceil(size / rows_per_block)) for size in partition_sizes]
    )[F.col("partition")]
    n_batches = max(1, math.ceil(n_queries / QUERIES_PER_BATCH))

    def collect_vectors(df: DataFrame) -> Column:
        return F.collect_list(
            F.struct("id", "vector", *{"tags"}.intersection(df.columns))
        )

    indexed_df = indexed_df.withColumn("draw", F.xxhash64("id"))
    if max(partition_sizes) > rows_per_block:
        indexed_df = salt_hot_keys(indexed_df, "draw", rows_per_block)
    # Blocks are small but compute-heavy, so fix the partition count rather than derive it from data size.
    blocks_df = (
        indexed_df.withColumn("block", F.pmod("draw", n_blocks).cast("int"))
        .repartition(get_shuffle_partitions(spark), "partition", "block")
        .groupBy("partition", "block")
        .agg(collect_vectors(indexed_df).alias("rows"))
    )
    batches_df = (
        probes_df.groupBy("partition", F.pmod(F.xxhash64("id"), F.lit(n_batches)))
        .agg(collect_vectors(probes_df).alias("queries"))
        .select(
            "partition",
            "queries",
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
        )
    )
    schema = f"query_id bigint, merge_no int, hits array<struct<cost: {score_type}, vec_id: bigint>>"
    tiles_df = batches_df.join(
        blocks_df.hint("shuffle_hash"), ["partition", "block"]
    ).select("block", "queries", "rows")
    arrow_type = to_arrow_type(DataType.fromDDL(score_type))
    merged_df = (
        tiles_df.mapInArrow(
            partial(_search_tiles, search=search, score_type=arrow_type), schema
        )
        .where(F.size("hits") > 0)
        .groupBy("query_id", "merge_no")
        .agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
        )
        .select("query_id", F.inline("hits"))
    )
    ranked_df = top_per_group(merged_df, ["query_id"], ["cost", "vec_id"], k)
    return ranked_df.select(
        "query_id", "rank", "vec_id", (0 - F.col("cost")).alias("score")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch],
    search: Callable[[Vectors, Vectors], Hits],
    score_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_no, *sides in zip(
            batch["block"].to_pylist(), batch["queries"], batch["rows"]
        ):
            dim = max(
                side.values.field("vector").value_lengths().to_numpy().max()
                for side in sides
            )
            queries, block = (_to_sorted_vectors(side.values, dim) for side in sides)
            hits = search(queries, block)
            costs = pa.array((0 - hits.score).tolist(), score_type)
            pairs = pa.StructArray.from_arrays(
                [costs, block.ids[hits.row]], ["cost", "vec_id"]
            )
            merge_no = np.full(
                len(queries.ids), block_no // _BLOCKS_PER_MERGE, dtype=np.int32
            )
            hits_by_query = group_by_row(pairs, hits.query, len(queries.ids))
            yield pa.record_batch(
                {"query_id": queries.ids, "merge_no": merge_no, "hits": hits_by_query}
            )


def _to_sorted_vectors(records: pa.StructArray, dim: int) -> Vectors:
    ids = records.field("id").to_numpy()
    order = np.argsort(ids)
    tags = records.field("tags").take(order) if "tags" in records.type.names else None
    return Vectors(ids[order], as_matrix(records.field("vector"), dim)[order], tags)
