"""IVF-style approximate nearest neighbour search over all passages, probing only each question's nearest cells."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.vectors import has_direction
from vitrine.operators.arrow_arrays import (
    SCORE_DECIMALS,
    as_lists,
    iter_cosine_batches,
    unit_vectors,
)
from vitrine.operators.cells import Cells, fit_hierarchical_cells, with_cell
from vitrine.operators.nearest import nearest_passages
from vitrine.operators.ordering import top_per_group
from vitrine.operators.tiles import with_single_corpus_id
from vitrine.session import ship_package
from vitrine.storage import stage

# The default number of cells is this factor times the square root of the passage count.
CELL_FACTOR = 4
INITIAL_PROBES = 3
SEARCH_RADIUS_FACTOR = 0.35

# Takes question-to-anchor cosine similarities, the anchors, and each question's score threshold.
# Returns a boolean mask of the cells to probe for each question.
_CellSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def search_cells(
    questions: DataFrame,
    indexed_passages: DataFrame,
    cells: Cells,
    n_probes: int,
    k: int = 5,
) -> DataFrame:
    """Return each question's ``k`` nearest passages within its ``n_probes`` nearest cells.

    If the passages are stored partitioned by cell, partition pruning can skip the cells that are not probed.
    """
    if n_probes < 1:
        raise ValueError(f"a search must probe at least one cell, not {n_probes}")
    return _search(
        questions,
        F.lit(-1.0),
        lambda cosines, *_: _nearest_cells_mask(cosines, n_probes),
        indexed_passages,
        cells,
        k,
    )


def approximate_nearest(
    questions: DataFrame,
    passages: DataFrame,
    dimensions: int,
    k: int = 5,
    reach: float = SEARCH_RADIUS_FACTOR,
    n_cells: int | None = None,
) -> DataFrame:
    """Return each question's approximate ``k`` nearest neighbours among all passages.

    The first pass probes the few nearest cells. Any passage closer than the ``k``-th hit lies in a spherical cap around
    the question, so the second pass probes every cell whose boundary is within ``reach`` times the cap's radius.
    ``reach=1`` is exact, but in high dimensions very little of a cap lies beyond a boundary at a third of its radius.
    Each question's results are independent of the other questions.
    """
    if not 0 <= reach <= 1:
        raise ValueError(f"the reach must be from 0 to 1, not {reach}")
    has_valid_embedding = has_direction(F.col("embedding"), dimensions)
    valid_questions = questions.filter(has_valid_embedding).select(
        "question_id", "embedding"
    )
    valid_passages = passages.filter(has_valid_embedding).select(
        "passage_id", "embedding"
    )
    n_passages = valid_passages.count()
    if not n_passages:
        return nearest_passages(
            with_single_corpus_id(valid_questions),
            with_single_corpus_id(valid_passages),
            dimensions,
            k,
        )

    # Among duplicate embeddings, only the k with the lowest passage ids can appear in the results.
    candidates = top_per_group(
        valid_passages.withColumn("copy_of", F.xxhash64("embedding")),
        ["copy_of"],
        ["passage_id"],
        k,
    )
    candidates = stage(candidates.select(valid_passages.columns), "contenders")
    cells = fit_hierarchical_cells(
        candidates, n_cells or CELL_FACTOR * math.isqrt(n_passages)
    )
    indexed_passages = stage(with_cell(candidates, cells), "cells")
    initial_hits = stage(
        search_cells(valid_questions, indexed_passages, cells, INITIAL_PROBES, k),
        "first-hits",
    )

    questions_with_threshold = valid_questions.join(
        initial_hits.filter(F.col("rank") == k).select("question_id", "score"),
        "question_id",
        "left",
    )
    additional_hits = _search(
        questions_with_threshold,
        F.coalesce("score", F.lit(-1.0)),
        partial(_cells_in_radius_mask, reach=reach),
        indexed_passages,
        cells,
        k,
    )
    sort_keys = [F.desc(F.round("score", SCORE_DECIMALS)), "passage_id"]
    return top_per_group(
        initial_hits.unionByName(additional_hits), ["question_id"], sort_keys, k
    )


def _search(
    questions: DataFrame,
    to_beat: Column,
    cell_selector: _CellSelector,
    indexed_passages: DataFrame,
    cells: Cells,
    k: int,
) -> DataFrame:
    n_cells, dimensions = cells.anchors.shape
    ship_package(questions.sparkSession)
    broadcast_anchors = questions.sparkSession.sparkContext.broadcast(cells.anchors)

    @F.arrow_udf("array<int>")
    def select_probe_cells(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
        batches = []
        remaining_thresholds = thresholds.to_numpy()
        for cosines in iter_cosine_batches(
            unit_vectors(embeddings), broadcast_anchors.value
        ):
            batch_thresholds, remaining_thresholds = np.split(
                remaining_thresholds, [len(cosines)]
            )
            cell_ids = np.broadcast_to(
                np.arange(n_cells, dtype=np.int32), cosines.shape
            )
            batches.append(
                as_lists(
                    cell_ids,
                    cell_selector(cosines, broadcast_anchors.value, batch_thresholds),
                )
            )
        return pa.concat_arrays(batches)

    valid_questions = questions.filter(has_direction(F.col("embedding"), dimensions))
    probes_df = stage(
        valid_questions.select(
            "question_id",
            "embedding",
            select_probe_cells("embedding", to_beat).alias("cells"),
        ),
        "probes",
    )
    questions_by_cell = probes_df.withColumn("corpus_id", F.explode("cells"))
    probed_cell_ids = questions_by_cell.agg(F.collect_set("corpus_id")).first()[0]
    if len(probed_cell_ids) <= n_cells // 2:
        indexed_passages = indexed_passages.filter(F.col("cell").isin(probed_cell_ids))
    return nearest_passages(
        questions_by_cell,
        indexed_passages.withColumnRenamed("cell", "corpus_id"),
        dimensions,
        k,
    )


def _nearest_cells_mask(cosines: np.ndarray, n_probes: int) -> np.ndarray:
    # Round so floating-point error in the matrix product cannot affect the ranking. Ties go to the lower cell id.
    n_cells = cosines.shape[1]
    rank_keys = np.rint(cosines * 10**SCORE_DECIMALS) * n_cells - np.arange(n_cells)
    cutoff_idx = max(n_cells - n_probes, 0)
    return rank_keys >= np.partition(rank_keys, cutoff_idx, axis=1)[:, [cutoff_idx]]


def _cells_in_radius_mask(
    cosines: np.ndarray, anchors: np.ndarray, to_beat: np.ndarray, reach: float
) -> np.ndarray:
    """Return a mask of unprobed cells whose boundary with the question's cell is within the search radius.

    The boundary distance and the radius are both measured as sines of angles.
    """
    anchor_distances = np.sqrt(
        np.maximum(2 - 2 * anchors[cosines.argmax(axis=1)] @ anchors.T, 0)
    )
    radius = np.sqrt(1 - to_beat.clip(0, 1) ** 2)[:, None]
    is_within_radius = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= reach * radius * anchor_distances
    )
    return (is_within_radius | (to_beat <= 0)[:, None]) & ~_nearest_cells_mask(
        cosines, INITIAL_PROBES
    )
