"""Exact top-k search without materializing the cross join of questions and passages.

Each corpus's passages and questions are hashed into blocks of bounded size. A *tile* pairs one block of
each. A task scores a tile as a matrix and returns only each question's top ``k``, which Spark then
merges. A small corpus fits in a single tile; larger ones are distributed across as many tasks as needed.

Questions have ``question_id`` and ``corpus_id``; passages have ``passage_id`` and ``corpus_id``. The ids
may be of any sortable type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from vitrine.functions.arrays import evaluate_once
from vitrine.operators.arrow_arrays import SCORE_DECIMALS
from vitrine.operators.ordering import top_per_group
from vitrine.operators.skew import (
    find_hot_keys,
    join_lookup,
    materialize_for_broadcast,
    get_shuffle_partitions,
)
from vitrine.session import ship_package

ROWS_PER_BLOCK = 4096
MAX_GROWTH = 8
TILES_PER_PARTITION = 4
# Score this many questions at a time to avoid holding a tile's full score matrix in memory.
QUESTIONS_PER_BATCH = 64
# Scores that differ by more than this cannot tie after rounding.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

# Prepares a tile's questions and passages, and returns a function that scores a slice of the questions.
Scorer = Callable[[pa.Table, pa.Table], Callable[[slice], np.ndarray]]


@dataclass(frozen=True)
class Tiling:
    """A tile partitioning plan, with block counts for the corpora that need more than one tile."""

    blocks: DataFrame
    hot: DataFrame

    @classmethod
    def of(
        cls,
        questions: DataFrame,
        passages: DataFrame,
        rows_per_block: int = ROWS_PER_BLOCK,
    ) -> Tiling:
        """Build a tiling from row counts, reading only ``corpus_id``. It is valid for any subset of these rows.

        Every row is shuffled once per block of the other side. To limit shuffle volume, a corpus with
        enough tiles for all partitions uses larger blocks, up to ``MAX_GROWTH`` times ``rows_per_block``.
        """
        corpus_rows = questions.select(
            "corpus_id", F.lit(True).alias("asks")
        ).unionByName(passages.select("corpus_id", F.lit(False).alias("asks")))
        n_questions = F.count_if("asks")
        n_passages = F.count_if(~F.col("asks"))
        target_tiles = TILES_PER_PARTITION * get_shuffle_partitions(
            questions.sparkSession
        )
        target_block_size = F.sqrt(n_questions / target_tiles * n_passages)
        block_size = F.least(
            F.greatest(target_block_size, F.lit(rows_per_block)),
            F.lit(MAX_GROWTH * rows_per_block),
        )
        block_counts = corpus_rows.groupBy("corpus_id").agg(
            F.ceil(n_questions / block_size).cast("int").alias("n_question_blocks"),
            F.ceil(n_passages / block_size).cast("int").alias("n_passage_blocks"),
        )
        large_corpora = block_counts.filter(
            F.greatest("n_question_blocks", "n_passage_blocks") > 1
        )
        return cls(
            materialize_for_broadcast(large_corpora),
            find_hot_keys(corpus_rows, ["corpus_id"]),
        )

    def top_k(
        self,
        questions: DataFrame,
        passages: DataFrame,
        scorer: Scorer,
        k: int,
        above: float = -np.inf,
    ) -> DataFrame:
        """Return ``(question_id, rank, passage_id, score)`` for each question's top ``k`` scores exceeding ``above``.

        Scores are compared after rounding to six decimals, and ties are broken by ascending passage id.
        """
        ship_package(questions.sparkSession)
        tiles = self._tiled(questions, "question", "passage").cogroup(
            self._tiled(passages, "passage", "question")
        )
        search_tile = partial(best_of_tile, scorer=scorer, k=k, above=above)
        return merge_tiles(
            tiles.applyInArrow(search_tile, candidate_schema(questions, passages)), k
        )

    def _tiled(self, df: DataFrame, side: str, other_side: str) -> GroupedData:
        """Group ``df`` by tile, hashing each row to one ``side`` block and replicating it per ``other_side`` block."""
        n_blocks = {
            name: F.coalesce(f"n_{name}_blocks", F.lit(1))
            for name in (side, other_side)
        }
        n_partitions = get_shuffle_partitions(df.sparkSession)
        # Assign a corpus's tiles to consecutive partitions. Hash partitioning would spread them unevenly across tasks.
        tile_index = F.col("question_block").cast("bigint") * n_blocks[
            "passage"
        ] + F.col("passage_block")
        return (
            join_lookup(
                df, self.blocks, ["corpus_id"], [f"{side}_id"], "left", self.hot
            )
            .filter(n_blocks[other_side] > 0)
            .withColumn(
                f"{side}_block",
                F.pmod(F.xxhash64(f"{side}_id"), n_blocks[side]).cast("int"),
            )
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), n_blocks[other_side] - 1)),
            )
            .withColumn(
                "partition",
                F.pmod(F.hash("corpus_id") + tile_index, F.lit(n_partitions)).cast(
                    "int"
                ),
            )
            .drop("n_question_blocks", "n_passage_blocks")
            .repartitionById(n_partitions, "partition")
            .groupBy("corpus_id", "question_block", "passage_block", "partition")
        )


def with_single_corpus_id(df: DataFrame) -> DataFrame:
    """Assign the same ``corpus_id`` to every row.

    The constant must be hidden from the optimizer, which would otherwise plan joins on it as nested loop joins.
    """
    return df.withColumn("corpus_id", evaluate_once(F.lit(0).cast("bigint")))


def best_of_tile(
    asked: pa.Table, searched: pa.Table, *, scorer: Scorer, k: int, above: float
) -> pa.Table:
    """Return one tile's candidates: each question's top ``k`` passages with scores exceeding ``above``."""
    searched = searched.sort_by("passage_id")
    batch_results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(asked) and len(searched):
        score_batch = scorer(asked, searched)
        for batch in iter_question_batches(len(asked)):
            batch_scores = score_batch(batch)
            rows, columns = _top_k_indices(batch_scores, k, above)
            batch_results.append(
                (batch.start + rows, columns, batch_scores[rows, columns])
            )
    rows, columns, scores = map(np.concatenate, zip(*batch_results))
    return pa.table(
        {
            "question_id": asked["question_id"].take(rows),
            "passage_id": searched["passage_id"].take(columns),
            "score": scores,
            "rounded": scores.round(SCORE_DECIMALS),
        }
    )


def candidate_schema(questions: DataFrame, passages: DataFrame) -> StructType:
    """Return the output schema of ``best_of_tile``."""
    return (
        StructType()
        .add("question_id", questions.schema["question_id"].dataType)
        .add("passage_id", passages.schema["passage_id"].dataType)
        .add("score", DoubleType())
        .add("rounded", DoubleType())
    )


def merge_tiles(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-tile candidates into each question's overall top ``k``, with their ``rank``."""
    ranked = top_per_group(
        candidates, ["question_id"], [F.desc("rounded"), "passage_id"], k
    )
    return ranked.select("question_id", "rank", "passage_id", "score")


def iter_question_batches(n_questions: int) -> Iterator[slice]:
    """Yield slices that split a tile's questions into batches for scoring."""
    for start in range(0, n_questions, QUESTIONS_PER_BATCH):
        yield slice(start, min(start + QUESTIONS_PER_BATCH, n_questions))


def _top_k_indices(
    scores: np.ndarray, k: int, above: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    tie_threshold = np.partition(scores, kth, axis=1)[:, [kth]] - TIE_MARGIN
    rows, columns = np.divmod(
        np.flatnonzero(scores > np.maximum(tie_threshold, above)), scores.shape[1]
    )
    sort_order = np.lexsort((-scores[rows, columns].round(SCORE_DECIMALS), rows))
    top_indices = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]
