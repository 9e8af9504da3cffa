"""Cluster vectors into IVF (inverted file index) cells, so a search over the whole store scans only a few cells.

Cells are fitted with spherical k-means (Dhillon and Modha, 2001) over all vectors. Only the centroids are
broadcast, and their size is validated. Unlike MLlib's k-means, every step is deterministic regardless of
partitioning: seeds are selected by hash, and sums use integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.arrow_arrays import (
    as_lists,
    iter_cosine_batches,
    normalize_rows,
    unit_vectors,
)
from vitrine.operators.skew import get_shuffle_partitions
from vitrine.session import ship_package
from vitrine.storage import stage

MAX_CENTROID_BYTES = 2**29
MAX_ITERATIONS = 200
# K-means has converged when at most this fraction of the vectors would be reassigned to another cell.
CONVERGENCE_THRESHOLD = 0.04
VECTORS_PER_TASK = 2**17

_FIXED_POINT_SCALE = 2.0**24
# Cosines within this tolerance are treated as equal, so scaled copies of a vector share a direction despite rounding.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Cells:
    """Fitted cells. Vectors are assigned to the nearest of ``anchors``; ``centres`` are the resulting centroids."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> Cells:
        """Load cells from a DataFrame produced by ``as_table``."""
        table = df.toArrow().sort_by("cell")
        return cls(
            unit_vectors(table["anchor"]),
            unit_vectors(table["centre"]),
            table["n_vectors"].to_numpy(),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per cell."""
        columns = {
            "cell": np.arange(len(self.sizes), dtype=np.int32),
            "n_vectors": self.sizes,
            "centre": as_lists(self.centres),
            "anchor": as_lists(self.anchors),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)


def fit_cells(
    vectors: DataFrame, n_cells: int, max_passes: int = MAX_ITERATIONS
) -> Cells:
    """Run spherical k-means on ``embedding`` until convergence. Every embedding must be normalizable.

    Returns fewer than ``n_cells`` cells only if there are fewer distinct directions. Raises an error if the fit
    does not converge within ``max_passes``, or if the centroids would exceed ``MAX_CENTROID_BYTES``.
    """
    if n_cells < 1:
        raise ValueError(f"the number of cells must be at least 1, not {n_cells}")
    ship_package(vectors.sparkSession)
    embeddings = stage(vectors.select("embedding"), "embeddings")
    first_row = embeddings.first()
    if first_row is None:
        return Cells(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0, dtype=np.int64))
    _check_size(n_cells, len(first_row[0]))

    cells, _ = _assign_all(embeddings, _select_seeds(embeddings, n_cells))
    for _ in range(max_passes - 1):
        anchors = cells.centres[cells.sizes > 0]
        new_seeds = (
            _select_seeds(embeddings, n_cells - len(anchors), anchors)
            if len(anchors) < n_cells
            else anchors[:0]
        )
        next_cells, n_reassigned = _assign_all(
            embeddings, np.concatenate([anchors, new_seeds]), cells
        )
        if (
            cells.sizes.all()
            and not len(new_seeds)
            and n_reassigned <= CONVERGENCE_THRESHOLD * cells.sizes.sum()
        ):
            return cells
        cells = next_cells
    raise RuntimeError(f"the cells have not settled after {max_passes} passes")


def fit_hierarchical_cells(
    vectors: DataFrame, n_cells: int, vectors_per_task: int = VECTORS_PER_TASK
) -> Cells:
    """Fit about ``n_cells`` cells in two levels, when there are too many to compare with every vector on each pass.

    ``fit_cells`` first fits ``sqrt(n_cells)`` coarse cells, which are subdivided in parallel in proportion to their
    size. A coarse cell too large for one task is split into hash buckets. ``sizes`` are counted within each bucket.
    """
    coarse = fit_cells(vectors, math.isqrt(n_cells))
    if not len(coarse.sizes):
        return coarse
    _check_size(n_cells, coarse.anchors.shape[1])
    cells_per_vector = n_cells / coarse.sizes.sum()

    def cluster_bucket(bucket: pa.Table) -> pa.Table:
        unit_vecs = unit_vectors(bucket.sort_by("draw")["embedding"])
        anchors, sizes = _run_local_kmeans(
            unit_vecs, math.ceil(cells_per_vector * len(unit_vecs))
        )
        return pa.table({"anchor": as_lists(anchors), "n_vectors": sizes})

    n_buckets = F.lit((coarse.sizes // vectors_per_task + 1).tolist())[F.col("cell")]
    assigned = with_cell(vectors.select("embedding"), coarse).withColumn(
        "draw", F.xxhash64("embedding")
    )
    bucketed = assigned.withColumn("part", F.pmod("draw", n_buckets)).repartition(
        get_shuffle_partitions(vectors.sparkSession), "cell", "part"
    )
    fine = (
        bucketed.groupBy("cell", "part")
        .applyInArrow(cluster_bucket, "anchor array<double>, n_vectors bigint")
        .toArrow()
    )
    anchors, first_indices = np.unique(
        unit_vectors(fine["anchor"]), axis=0, return_index=True
    )
    return Cells(anchors, anchors, fine["n_vectors"].to_numpy()[first_indices])


def with_cell(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add each vector's ``cell`` and its cosine ``similarity`` to that cell's centroid."""
    ship_package(vectors.sparkSession)
    cells_bc = vectors.sparkSession.sparkContext.broadcast(
        (cells.anchors, cells.centres)
    )

    @F.arrow_udf("struct<cell: int, similarity: double>")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        anchors, centroids = cells_bc.value
        unit_vecs = unit_vectors(embeddings)
        labels = _find_nearest_anchors(unit_vecs, anchors)
        return pa.StructArray.from_arrays(
            [labels, _rowwise_cosines(unit_vecs, centroids[labels])],
            ["cell", "similarity"],
        )

    return vectors.withColumn("_place", assign_cell("embedding")).select(
        *vectors.columns, "_place.*"
    )


def _check_size(n_cells: int, dimensions: int) -> None:
    if n_cells > (max_cells := MAX_CENTROID_BYTES // (8 * dimensions)):
        raise ValueError(
            f"the number of cells can be at most {max_cells} for vectors of this length, not {n_cells}"
        )


def _select_seeds(
    vectors: DataFrame, n_seeds: int, centroids: np.ndarray | None = None
) -> np.ndarray:
    """Select up to ``n_seeds`` distinct unit vectors by hash or, given ``centroids``, those farthest from them."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        existing = centroids_bc.value
        for batch in batches:
            unit_vecs = unit_vectors(batch["embedding"])
            cosines = (
                np.zeros(len(unit_vecs))
                if existing is None
                else _rowwise_cosines(
                    unit_vecs, existing[_find_nearest_anchors(unit_vecs, existing)]
                )
            )
            hashes = np.rint(unit_vecs * 1e4).astype(np.int64) @ np.random.default_rng(
                0
            ).integers(2**63, size=unit_vecs.shape[1])
            order = np.lexsort((*unit_vecs.T[::-1], hashes, cosines))
            order = order[cosines[order] < 1 - 10 * _ROUNDING_TOLERANCE]
            best = order[
                np.sort(np.unique(hashes[order], return_index=True)[1])[:n_seeds]
            ]
            yield pa.record_batch(
                {
                    "fit": cosines[best],
                    "draw": hashes[best],
                    "unit": as_lists(unit_vecs[best]),
                }
            )

    candidates = vectors.mapInArrow(
        select_candidates, "fit double, draw bigint, unit array<double>"
    )
    deduplicated = candidates.groupBy("draw").agg(
        F.min(F.struct("fit", "unit")).alias("best")
    )
    seeds = unit_vectors(
        deduplicated.orderBy("best.fit", "draw")
        .limit(n_seeds)
        .select("best.unit")
        .toArrow()["unit"]
    )
    centroids_bc.destroy()
    return seeds if centroids is None else seeds.reshape(-1, centroids.shape[1])


def _assign_all(
    vectors: DataFrame, anchors: np.ndarray, previous_cells: Cells | None = None
) -> tuple[Cells, int]:
    """Run one k-means pass. Return the new cells and the number of vectors reassigned from ``previous_cells``."""
    state_bc = vectors.sparkSession.sparkContext.broadcast((anchors, previous_cells))
    # One row per cell: the vector sum, the vector count, and the number of vectors reassigned to it.
    shape = (len(anchors), anchors.shape[1] + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        new_anchors, old_cells = state_bc.value
        totals = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            unit_vecs = unit_vectors(batch["embedding"])
            labels = _find_nearest_anchors(unit_vecs, new_anchors)
            old_centroids = (
                new_anchors[labels]
                if old_cells is None
                else old_cells.centres[
                    _find_nearest_anchors(unit_vecs, old_cells.anchors)
                ]
            )
            is_reassigned = (
                _rowwise_cosines(unit_vecs, new_anchors[labels] - old_centroids)
                > _ROUNDING_TOLERANCE
            )
            increments = np.column_stack(
                [
                    np.rint(unit_vecs * _FIXED_POINT_SCALE),
                    np.ones(len(unit_vecs)),
                    is_reassigned,
                ]
            )
            np.add.at(totals, labels, increments.astype(np.int64))
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [flat_indices, totals.ravel()[flat_indices]], ["slot", "total"]
        )

    partial_sums = vectors.mapInArrow(compute_partial_sums, "slot bigint, total bigint")
    merged = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    state_bc.destroy()
    totals = np.zeros(shape, dtype=np.int64)
    totals.flat[merged["slot"].to_numpy()] = merged["total"].to_numpy()
    return Cells(anchors, normalize_rows(totals[:, :-2]), totals[:, -2]), int(
        totals[:, -1].sum()
    )


def _run_local_kmeans(
    unit_vecs: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_cells`` centroids and cell sizes. The first vectors are the seeds, so order them randomly."""
    centroids, labels = unit_vecs[:n_cells], np.full(len(unit_vecs), -1)
    for _ in range(MAX_ITERATIONS):
        old_labels, labels = labels, _find_nearest_anchors(unit_vecs, centroids)
        centroids = normalize_rows(
            np.column_stack(
                [np.bincount(labels, values, len(centroids)) for values in unit_vecs.T]
            )
        )
        if np.mean(labels != old_labels) <= CONVERGENCE_THRESHOLD:
            break
    sizes = np.bincount(labels, minlength=len(centroids))
    return centroids[sizes > 0], sizes[sizes > 0]


def _find_nearest_anchors(unit_vecs: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    batches = iter_cosine_batches(unit_vecs, anchors)
    nearest = [
        (cosines >= cosines.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE).argmax(
            axis=1
        )
        for cosines in batches
    ]
    return np.concatenate(nearest).astype(np.int32)


def _rowwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
