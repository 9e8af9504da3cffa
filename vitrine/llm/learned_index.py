"""Approximate nearest neighbour search by inner product, using learned partitions.

A ``Router`` assigns each vector to one partition and routes each query to its most probable partitions, whose
vectors are then scored exactly. The probed partitions depend only on the index, not on other queries. Oversized
partitions are split by a child router trained on their vectors, so the partition count grows with the table.

Routing uses direction only, but a high-norm vector can have large inner products with queries in other directions.
Vectors whose norm exceeds nearly all of the training sample therefore go into an extra partition that every query
probes.
"""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import all_finite
from vitrine.llm.blocks import (
    ROWS_PER_BLOCK,
    Hits,
    Vectors,
    as_matrix,
    deduplicate_by_id,
    search_blocks,
)
from vitrine.llm.router import Router, fit_router
from vitrine.operators.arrow_arrays import as_lists, flatten_lists
from vitrine.operators.skew import get_shuffle_partitions
from vitrine.session import ship_package
from vitrine.storage import stage

SAMPLE_ROWS = 16_384
MAX_PARTITIONS = 128
TARGET_RECALL = 0.96
# Fraction of the sample treated as high-norm vectors.
HIGH_NORM_FRACTION = 0.01
SPLIT_THRESHOLD_ROWS = 2 * ROWS_PER_BLOCK

_QUERIES_PER_SLICE = 512


@dataclass(frozen=True)
class Routing:
    """A ``top`` router, ``lower`` routers for oversized partitions, and one partition for norms above ``longest``."""

    top: Router
    longest: float
    lower: Mapping[int, Router] = field(default_factory=dict)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The first partition id under each top-level partition, followed by the high-norm partition id."""
        counts = [
            self.lower[i].n_partitions if i in self.lower else 1
            for i in range(self.top.n_partitions)
        ]
        return np.cumulative_sum(np.array(counts), include_initial=True)

    def homes(self, vectors: pa.Array) -> pa.Array:
        """Return the partition id assigned to each vector."""
        top_partitions = self.top.home(as_matrix(vectors, self.top.n_inputs))
        partitions = self.firsts[top_partitions]
        for parent in self.lower.keys() & set(top_partitions.tolist()):
            router = self.lower[parent]
            in_parent = top_partitions == parent
            partitions[in_parent] += router.home(
                as_matrix(vectors.filter(in_parent), router.n_inputs)
            )
        return pa.array(
            np.where(
                _compute_norms(vectors) > self.longest, self.firsts[-1], partitions
            ),
            pa.int32(),
        )

    def probed(
        self, vectors: pa.Array, sizes: np.ndarray, min_rows: int
    ) -> pa.ListArray:
        """Return each query's partitions, covering the router's probability mass and ``min_rows`` at each level."""
        top_mask = _compute_probe_mask(
            self.top, vectors, np.add.reduceat(sizes, self.firsts)[:-1], min_rows
        )
        is_probed = np.column_stack(
            [
                np.repeat(top_mask, np.diff(self.firsts), axis=1),
                np.ones(len(vectors), bool),
            ]
        )
        for parent, router in self.lower.items():
            mask = top_mask[:, parent]
            children = slice(*self.firsts[parent : parent + 2])
            is_probed[mask, children] = _compute_probe_mask(
                router, vectors.filter(mask), sizes[children], min_rows
            )
        return as_lists(
            np.broadcast_to(np.arange(len(sizes), dtype=np.int32), is_probed.shape),
            is_probed & (sizes > 0),
        )


@dataclass(frozen=True)
class LearnedIndex:
    """An index of valid vectors: ``rows`` holds ``id``, ``vector`` and ``partition``; ``sizes`` holds row counts."""

    routing: Routing
    rows: DataFrame
    sizes: tuple[int, ...]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        max_partitions: int = MAX_PARTITIONS,
        target_recall: float = TARGET_RECALL,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
        split_above: int = SPLIT_THRESHOLD_ROWS,
    ) -> LearnedIndex:
        """Fit a router on a hash-based sample of at most ``sample_rows`` vectors, then index all valid vectors.

        ``target_recall`` is the fraction of true neighbours to aim for. A row is skipped if its id is null, or its
        vector is null, empty, zero or has a null or non-finite component. Short vectors are zero-padded. Rows are not
        deduplicated, and other columns are ignored. An empty table produces an index that returns no hits.

        Each partition is trained on at least ``router.ROWS_PER_PARTITION`` distinct vectors, so a table with fewer
        than about 150 has one partition and is searched exactly. Each router has at most ``max_partitions``
        partitions. Top-level partitions with more than ``split_above`` rows are split into partitions of about half
        that threshold, each by a child router fitted on its own sample.
        """
        ship_package(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors, vec_id, embedding)
        sample = (
            _oversample(valid_df, F.lit(max(valid_df.count(), 1)), sample_rows)
            .orderBy("draw")
            .limit(sample_rows)
        )
        sample = sample.toArrow()["vector"].combine_chunks()
        norms = _compute_norms(sample)
        norm_threshold = (
            np.quantile(norms, 1 - HIGH_NORM_FRACTION, method="lower")
            if len(norms)
            else 0.0
        )
        top = fit_router(
            as_matrix(sample).astype(np.float64)[norms <= norm_threshold],
            max_partitions,
            target_recall,
        )
        index = cls._placed(valid_df, Routing(top, norm_threshold))
        sizes = index.sizes
        if not (
            oversized := [
                partition
                for partition, size in enumerate(sizes[:-1])
                if size > split_above
            ]
        ):
            return index

        def fit_child_router(group: pa.Table) -> pa.Table:
            matrix = as_matrix(
                group.sort_by("draw")["vector"].combine_chunks()[:sample_rows]
            ).astype(np.float64)
            parent = group["partition"][0].as_py()
            router = fit_router(
                matrix,
                min(max_partitions, 2 * sizes[parent] // split_above),
                (1 + target_recall) / 2,
            )
            return pa.table({"parent": [parent], "router": [pickle.dumps(router)]})

        parent = F.col("partition")
        samples = _oversample(
            index.rows.filter(parent.isin(oversized)),
            F.lit(list(sizes))[parent],
            sample_rows,
        )
        groups = samples.repartition(
            get_shuffle_partitions(vectors.sparkSession), parent
        ).groupBy(parent)
        fitted = groups.applyInArrow(
            fit_child_router, "parent bigint, router binary"
        ).collect()
        child_routers = {parent: pickle.loads(router) for parent, router in fitted}
        return cls._placed(index.rows, replace(index.routing, lower=child_routers))

    @classmethod
    def _placed(cls, vectors: DataFrame, routing: Routing) -> LearnedIndex:
        rows = stage(
            vectors.withColumn(
                "partition", F.arrow_udf(routing.homes, "int")("vector")
            ),
            "learned-index",
        )
        sizes = dict(rows.groupBy("partition").count().collect())
        return cls(
            routing,
            rows,
            tuple(
                sizes.get(partition, 0) for partition in range(routing.firsts[-1] + 1)
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        rows_per_block: int = ROWS_PER_BLOCK,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
        exact: bool = False,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``score`` is the double-precision inner product, and ties go to the smaller id. A query gets fewer than ``k``
        hits only if the index has too few vectors. Queries are validated as in ``build`` and deduplicated by id.
        Set ``exact`` to probe all partitions.
        """
        queries = _filter_valid_vectors(queries, vec_id, embedding)
        probes = self.probes(
            deduplicate_by_id(queries),
            min_rows=sum(self.sizes) if exact else 2 * (k + 1),
        )
        # Coalesce small partitions into bundles, so a query is shuffled once per bundle and its hits are merged there.
        _, bundles = np.unique(
            (np.cumsum(self.sizes) - self.sizes) // rows_per_block, return_inverse=True
        )
        bundle = F.split(F.lit(",".join(map(str, bundles))), ",").cast("array<int>")[
            F.col("partition")
        ]
        rows = self.rows.withColumns(
            {"tags": F.array("partition"), "partition": bundle}
        )
        tags = F.collect_list("partition").alias("tags")
        probes = (
            probes.groupBy("id", "vector", bundle.alias("bundle"))
            .agg(tags)
            .withColumnRenamed("bundle", "partition")
        )
        bundle_sizes = np.bincount(bundles, self.sizes).astype(int).tolist()
        rerank = partial(_rerank_partitions, k=k, skip_own_id=skip_own_id)
        return search_blocks(
            rows,
            bundle_sizes,
            probes,
            queries.count(),
            rerank,
            "double",
            k,
            rows_per_block,
        )

    def measure_recall(
        self, queries: DataFrame, k: int, **options: object
    ) -> float | None:
        """Return the recall of ``search`` against a brute-force search, or None if there are no true neighbours."""
        exact_hits, approx_hits = (
            self.search(queries, k, exact=exact, **options) for exact in (True, False)
        )
        retrieved = approx_hits.select(
            "query_id", "vec_id", F.lit(True).alias("is_found")
        ).distinct()
        joined = exact_hits.join(retrieved, ["query_id", "vec_id"], "left")
        return joined.agg(F.try_divide(F.count("is_found"), F.count("*"))).first()[0]

    def probes(self, queries: DataFrame, min_rows: int) -> DataFrame:
        """Explode each query into one row per ``partition`` that its ``vector`` probes. See ``Routing.probed``."""
        routing = self.routing
        sizes = np.array(self.sizes)

        @F.arrow_udf("array<int>")
        def route_queries(batch: pa.Array) -> pa.Array:
            chunks = (
                batch.slice(offset, _QUERIES_PER_SLICE)
                for offset in range(0, len(batch), _QUERIES_PER_SLICE)
            )
            return pa.concat_arrays(
                [routing.probed(chunk, sizes, min_rows) for chunk in chunks]
            )

        return queries.withColumn("partition", F.explode(route_queries("vector")))


def _compute_probe_mask(
    router: Router, vectors: pa.Array, sizes: np.ndarray, min_rows: int
) -> np.ndarray:
    partitions, mass_before = router.ranking(as_matrix(vectors, router.n_inputs))
    ranked_sizes = sizes[partitions]
    is_probed = (mass_before <= router.mass) | (
        ranked_sizes.cumsum(axis=1) - ranked_sizes < min_rows
    )
    return np.take_along_axis(is_probed, np.argsort(partitions, axis=1), axis=1)


def _oversample(vectors: DataFrame, n_rows: Column, sample_rows: int) -> DataFrame:
    """Sample about ``2 * sample_rows`` of ``n_rows`` rows by a hash, added as ``draw``, regardless of partitioning."""
    return vectors.withColumn("draw", F.xxhash64("id", "vector")).filter(
        F.pmod("draw", n_rows) < 2 * sample_rows
    )


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    projected = vectors.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).alias("vector")
    )
    is_nonzero = (F.array_min("vector") != 0) | (F.array_max("vector") != 0)
    return projected.filter(
        F.col("id").isNotNull() & all_finite(F.col("vector")) & is_nonzero
    )


def _compute_norms(vectors: pa.Array) -> np.ndarray:
    return np.linalg.norm(as_matrix(vectors).astype(np.float64), axis=1)


def _rerank_partitions(
    queries: Vectors, block: Vectors, k: int, skip_own_id: bool
) -> Hits:
    """Score each partition in the block against only the queries that probe it."""
    (probe_queries, probed), partitions, all_hits = (
        flatten_lists(pa.chunked_array([queries.tags])),
        block.tags.flatten().to_numpy(),
        [],
    )
    for partition in np.unique(partitions):
        query_idx = probe_queries[probed.to_numpy() == partition]
        row_idx = np.flatnonzero(partitions == partition)
        query_subset = Vectors(queries.ids[query_idx], queries.matrix[query_idx])
        candidates = Vectors(block.ids[row_idx], block.matrix[row_idx])
        hits = _rerank(query_subset, candidates, k, skip_own_id)
        all_hits.append(Hits(query_idx[hits.query], row_idx[hits.row], hits.score))
    return Hits(*map(np.concatenate, zip(*all_hits))).best(k)


def _rerank(queries: Vectors, block: Vectors, k: int, skip_own_id: bool) -> Hits:
    query_matrix = queries.matrix.astype(np.float64)
    block_matrix = block.matrix.astype(np.float64)
    approx_scores = query_matrix @ block_matrix.T
    if skip_own_id:
        approx_scores[queries.ids[:, None] == block.ids] = -np.inf
    # Rounding in a matrix product varies by position, so use it only to select candidates. Their scores are then
    # summed in dimension order, so identical vectors tie exactly.
    effective_k = min(k, len(block_matrix))
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(block_matrix).max()
    threshold = (
        np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    query_idx, row_idx = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_values, block_values in zip(
        np.ascontiguousarray(query_matrix.T), np.ascontiguousarray(block_matrix.T)
    ):
        scores += query_values[query_idx] * block_values[row_idx]
    return Hits(query_idx, row_idx, scores).best(k)
