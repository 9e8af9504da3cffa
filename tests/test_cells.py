from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_same_rows, make_df, collect_dicts, collect_tuples
from vitrine.operators import cells
from vitrine.operators.arrow_arrays import normalize_rows
from vitrine.operators.cell_search import approximate_nearest
from vitrine.plans import search
from vitrine.sources.tables import read_table


def table(spark, entity, vectors):
    return make_df(
        spark,
        f"{entity}s",
        [{f"{entity}_id": n, "embedding": vector} for n, vector in enumerate(vectors)],
    )


def collect_unit_vectors(df, id_column, dimensions):
    rows = [
        row
        for row in collect_dicts(df)
        if brute_force.is_valid_vector(row["embedding"], dimensions)
        and any(row["embedding"])
    ]
    return {row[id_column]: normalize_rows([row["embedding"]])[0] for row in rows}


def check_hits_and_get_recall(hits, questions, passages, dimensions):
    """Validate the scores and ranks in ``hits`` and return recall@5 against exact search."""
    question_vectors = collect_unit_vectors(questions, "question_id", dimensions)
    passage_vectors = collect_unit_vectors(passages, "passage_id", dimensions)
    passage_matrix = np.array(list(passage_vectors.values()))
    scores_by_question = {}
    for question_id, rank, passage_id, score in collect_tuples(
        hits, "question_id", "rank", "passage_id", "score"
    ):
        scores_by_question.setdefault(question_id, {})[passage_id] = score
        assert rank == len(scores_by_question[question_id]) <= 5
        assert score == pytest.approx(
            question_vectors[question_id] @ passage_vectors[passage_id]
        )
    n_hits = 0
    for question_id, scores in scores_by_question.items():
        assert list(scores.items()) == brute_force.rank_top_k(scores, 5)
        n_hits += sum(
            score
            >= np.sort(passage_matrix @ question_vectors[question_id])[-5:][0] - 1e-6
            for score in scores.values()
        )
    return n_hits / (min(5, len(passage_vectors)) * len(question_vectors))


def test_clustering_converges_on_shared_passages(spark, data_dir, folder):
    passages = read_table(spark, data_dir, "passages")
    assignments = collect_tuples(search.vector_index_cells(spark, data_dir))
    passage_vectors = collect_unit_vectors(passages, "passage_id", 64)
    passage_ids, cell_ids, similarity = map(np.array, zip(*assignments))
    assert passage_ids.tolist() == sorted(passage_vectors) and set(cell_ids) == set(
        range(16)
    )

    unit_vectors = np.array([passage_vectors[passage_id] for passage_id in passage_ids])
    centroids = normalize_rows(
        [unit_vectors[cell_ids == cell_id].mean(axis=0) for cell_id in range(16)]
    )
    cosines = unit_vectors @ centroids.T
    assert similarity == pytest.approx(
        cosines[np.arange(len(passage_ids)), cell_ids], abs=1e-6
    )
    assert np.mean(cosines.max(axis=1) <= similarity + 1e-6) >= 0.95

    reindexed_df = search.organize_vectors(passages.repartition(5), folder)
    assert collect_tuples(reindexed_df, "passage_id", "cell") == [
        row[:2] for row in assignments
    ]
    saved_centroids = collect_tuples(
        spark.read.parquet(f"{folder}/centres"), "cell", "centre"
    )
    assert np.allclose(
        [centroid for _, centroid in saved_centroids], centroids, atol=1e-6
    )
    assert Path(folder, "vectors/cell=15").is_dir()


def test_handles_fewer_distinct_directions_than_cells(spark, folder):
    vectors = [[1.0, 0.0], [3.0, 0.0], [0.0, 1.0], [0.0, 0.0], [NAN, 1.0], None]
    first, scaled, orthogonal = collect_tuples(
        search.organize_vectors(
            table(spark, "passage", vectors), folder, 16, dimensions=2
        )
    )
    assert (
        first[1:] == scaled[1:]
        and first[1] != orthogonal[1]
        and first[2] == orthogonal[2] == 1.0
    )


def test_many_collinear_vectors_leave_no_cell_empty(spark, folder):
    rng = np.random.default_rng(0)
    collinear_vectors = np.arange(1, 5001)[:, None] * rng.normal(size=64)
    passages = table(
        spark,
        "passage",
        [*collinear_vectors.tolist(), *rng.normal(size=(250, 64)).tolist()],
    )
    _, cell_ids = zip(
        *collect_tuples(search.organize_vectors(passages, folder), "passage_id", "cell")
    )
    assert set(cell_ids) == set(range(16)) and len(set(cell_ids[:5000])) == 1


def test_fit_cells_raises_on_non_convergence_or_too_many_cells(spark):
    passages = table(
        spark, "passage", np.random.default_rng(0).normal(size=(2000, 8)).tolist()
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cells.fit_cells(passages, 16, max_passes=2)
    with pytest.raises(ValueError, match="at most"):
        cells.fit_cells(passages, 10**9)


def test_hierarchical_cells_cover_all_vectors_regardless_of_partitioning(spark):
    passages = table(
        spark, "passage", np.random.default_rng(0).normal(size=(3000, 4)).tolist()
    )
    first, second = (
        cells.fit_hierarchical_cells(passages.repartition(n), 100, vectors_per_task=200)
        for n in (1, 5)
    )
    assert np.array_equal(first.anchors, second.anchors)
    assert 100 <= len(first.sizes) <= 130 and first.sizes.sum() == 3000


def test_opposite_vectors_produce_zero_centroid(spark, folder):
    passages = table(spark, "passage", [[1.0, 2.0], [-1.0, -2.0]])
    assert collect_tuples(
        search.organize_vectors(passages, folder, 1, dimensions=2)
    ) == [(0, 0, 0.0), (1, 0, 0.0)]
    with pytest.raises(ValueError, match="number of cells"):
        cells.fit_cells(passages, 0)


def test_approximate_search_recall_on_shared_data(spark, data_dir):
    questions, passages = (
        read_table(spark, data_dir, name) for name in ("questions", "passages")
    )
    assert (
        check_hits_and_get_recall(
            search.approx_dense_topk(spark, data_dir), questions, passages, 64
        )
        >= 0.9
    )


def test_approximate_search_maintains_recall_on_unclustered_data(spark):
    rng = np.random.default_rng(0)
    duplicates = [[1.0] * 24] * 700
    passages = table(
        spark,
        "passage",
        [*rng.normal(size=(1400, 24)).tolist(), *duplicates, None, [0.0] * 24],
    )
    questions = table(
        spark,
        "question",
        [*rng.normal(size=(900, 24)).tolist(), duplicates[0], [NAN] * 24],
    )
    assert (
        check_hits_and_get_recall(
            approximate_nearest(questions, passages, 24), questions, passages, 24
        )
        >= 0.9
    )


def test_hits_are_independent_of_query_batch_and_exact_at_full_reach(spark):
    rng = np.random.default_rng(1)
    passages = table(spark, "passage", rng.normal(size=(1500, 6)).tolist())
    questions = table(spark, "question", rng.normal(size=(500, 6)).tolist())
    full_batch_hits = collect_tuples(
        approximate_nearest(questions, passages, 6, reach=0.1).filter(
            "question_id < 40"
        )
    )
    subset_hits = collect_tuples(
        approximate_nearest(
            questions.filter("question_id < 40"), passages, 6, reach=0.1
        )
    )
    assert_same_rows(subset_hits, full_batch_hits)
    assert (
        check_hits_and_get_recall(
            approximate_nearest(questions, passages, 6, reach=1), questions, passages, 6
        )
        == 1
    )


def test_approximate_search_handles_fewer_than_k_passages(spark):
    passages = table(spark, "passage", [[1.0, 0.0], [-1.0, 0.5]])
    questions = table(spark, "question", [[1.0, 1.0]])
    assert (
        check_hits_and_get_recall(
            approximate_nearest(questions, passages, 2), questions, passages, 2
        )
        == 1
    )


def test_saved_index_recall_on_shared_data(spark, data_dir, folder):
    questions, passages = (
        read_table(spark, data_dir, name) for name in ("questions", "passages")
    )
    search.organize_vectors(passages, folder)
    assert (
        check_hits_and_get_recall(
            search.search_organized(questions, folder, folder), questions, passages, 64
        )
        >= 0.85
    )


def test_search_reads_only_probed_partitions(spark, folder):
    axis_vectors = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]]
    assignments = collect_tuples(
        search.organize_vectors(
            table(spark, "passage", axis_vectors), folder, 4, dimensions=2
        )
    )
    questions = table(spark, "question", [[0.9, 0.1], None])
    assert (
        len(
            collect_tuples(
                search.search_organized(questions, folder, folder, n_probes=9)
            )
        )
        == 4
    )
    # Corrupt the partitions that should be pruned, so the search fails if it reads one.
    for _, unprobed_cell, _ in assignments[2:]:
        for file in Path(folder, f"vectors/cell={unprobed_cell}").glob("*.parquet"):
            file.write_text("damaged")
    hits = search.search_organized(questions, folder, folder, n_probes=2)
    assert collect_tuples(hits, "rank", "passage_id") == [(1, 0), (2, 1)]
