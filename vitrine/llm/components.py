"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.skew import join_lookup
from vitrine.session import ship_package
from vitrine.storage import stage

LINKS_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``. Roots have no row.

    Every input edge must point to a smaller parent. Each iteration runs union-find within batches, then applies
    pointer jumping to halve path lengths, until every node points directly to its root. Children are never
    collected by parent, so even very large components stay distributed.
    """
    ship_package(edges.sparkSession)
    while True:
        parents = edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        edges = stage(parents.mapInArrow(_merge_batches, LINKS_SCHEMA), "links")
        endpoints = edges.unionByName(
            edges.select(F.col("parent").alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("grandparent"), F.count("*").alias("n")
        )
        # A node is unresolved if it has a parent and also a child or a second parent.
        unresolved = node_stats.filter(
            F.col("grandparent").isNotNull() & (F.col("n") > 1)
        )
        unresolved = stage(
            unresolved.select(F.col("node").alias("parent"), "grandparent"), "unsettled"
        )
        if unresolved.isEmpty():
            return edges
        with_grandparents = join_lookup(
            edges, unresolved, ["parent"], salt_by=["node"], how="left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


class UnionFind:
    """Vectorized union-find over the nodes of one batch. The node array may contain duplicates."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair of nodes, given as indices into the original node array."""
        left = self._roots[self._numbers[left]]
        right = self._roots[self._numbers[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def links(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to the root of its component."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = batch["parents"].flatten().to_numpy()
        union_find = UnionFind(np.concatenate([batch["node"].to_numpy(), parents]))
        union_find.join(
            batch["parents"].value_parent_indices().to_numpy(),
            len(batch) + np.arange(len(parents)),
        )
        yield union_find.links()
