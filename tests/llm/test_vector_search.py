import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import make_vectors_df, with_conflicting_columns
from tests.support import (
    INF,
    NAN,
    NO_BROADCAST,
    assert_matches_sql,
    evaluate,
    session_settings,
    collect_tuples,
)
from vitrine.llm import blocks, maxscore, queries, queries_sql, router
from vitrine.llm.learned_index import LearnedIndex
from vitrine.operators.arrow_arrays import normalize_rows
from vitrine.sources.tables import read_table


def brute_force_top_k(matrix, query_ids, k):
    """Score every pair and return each query's top ``k`` as ``(query_id, rank, vec_id, score)``, excluding itself."""
    hits = []
    for query in query_ids:
        scores = (matrix * matrix[query]).sum(axis=1)
        neighbours = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ]
        hits += [
            (query, rank, row, scores[row].item())
            for rank, row in enumerate(neighbours[:k], 1)
        ]
    return hits


def check_hits_and_get_recall(hits, matrix, query_ids, k):
    """Validate the scores and ordering of ``hits``, then return recall@k."""
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert [hit[3] for hit in hits] == pytest.approx(
        [matrix[hit[0]] @ matrix[hit[2]] for hit in hits], rel=1e-12
    )
    return len(
        {hit[::2] for hit in hits}
        & {hit[::2] for hit in brute_force_top_k(matrix, query_ids, k)}
    ) / len(hits)


def generate_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 24))[rng.integers(40, size=n_rows)] + 0.4 * rng.normal(
        size=(n_rows, 24)
    )


def make_weights_df(spark, rows, ids=None):
    return make_vectors_df(spark, rows, "weights", pa.int64(), ids)


@pytest.mark.parametrize(
    ("low", "high", "density"),
    [(-30, 30, 1.0), (-1, 2, 1.0), (0, 200, 0.1), (-(2**27), 2**27, 0.5)],
)
def test_maxscore_is_exact_with_ties_and_duplicates(spark, low, high, density):
    rng = np.random.default_rng(0)
    matrix = rng.integers(low, high, (1500, 16)) * (rng.random((1500, 16)) < density)
    matrix[::3] = matrix[0]
    vectors_df = make_weights_df(spark, matrix.tolist())
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    with session_settings(spark, NO_BROADCAST):
        hits = maxscore.top_k(
            vectors_df,
            queries_df,
            7,
            skip_own_id=True,
            rows_per_shard=80 if low else 999,
        )
        assert collect_tuples(hits) == brute_force_top_k(matrix, range(0, 1500, 25), 7)


@pytest.mark.parametrize("scale", [1, 2**29])
def test_search_shard_returns_only_rows_meeting_score_threshold(scale):
    shard = blocks.Vectors(np.arange(200), scale * np.arange(200)[:, None])
    thresholds = pa.array([[198 * scale], [2**63 - 1], [-(2**63)], [], None])
    weights = np.array([[1], [1], [1], [1], [-scale]])
    hits = maxscore.search_shard(
        blocks.Vectors(np.arange(5), weights, thresholds), shard, 3, False
    )
    rows_by_query = [hits.row[hits.query == query].tolist() for query in range(5)]
    assert rows_by_query == [
        [199, 198],
        [],
        [199, 198, 197],
        [199, 198, 197],
        [0, 1, 2],
    ]


def test_first_pass_with_fewer_than_k_hits_sets_no_threshold(spark):
    matrix = np.random.default_rng(0).integers(-9, 9, (40, 4))
    vectors_df = make_weights_df(spark, matrix.tolist())
    hits = maxscore.top_k(
        vectors_df,
        vectors_df.filter("vec_id < 3"),
        30,
        skip_own_id=True,
        rows_per_shard=4,
    )
    assert collect_tuples(hits) == brute_force_top_k(matrix, range(3), 30)


def test_terms_with_cumulative_upper_bound_below_threshold_are_non_essential():
    postings = np.array([[9, 0, 1], [1, 2, 0], [-3, 5, 0], [0, 0, 1]])
    terms, upper_bounds, n_non_essential = maxscore.split_terms(
        np.array([[2, 1, -2, 1]]), postings, np.array([8])
    )
    assert (terms.tolist(), upper_bounds.tolist(), n_non_essential.tolist()) == (
        [[3, 1, 2, 0]],
        [[0, 1, 3, 9, 27]],
        [2],
    )


def test_maxscore_handles_edge_case_rows(spark):
    weights = [[1, 2], [-1], [], None, [None, 1], [2**40, 0], [5, 5], [0, 1], [0, 1]]
    vectors_df = with_conflicting_columns(
        make_weights_df(spark, weights, ids=[0, 1, 2, 3, 4, 5, None, 7, 7]),
        "id",
        "vector",
        "partition",
    )
    hits = maxscore.top_k(
        vectors_df,
        vectors_df.filter("vec_id IN (0, 3)").union(vectors_df.filter("vec_id = 0")),
        20,
    )
    assert collect_tuples(hits) == [
        (0, 1, 5, 2**40),
        (0, 2, 0, 5),
        (0, 3, 7, 2),
        (0, 4, 7, 2),
        (0, 5, 2, 0),
        (0, 6, 1, -1),
    ]
    empty_df = make_weights_df(spark, [])
    assert (
        collect_tuples(maxscore.top_k(empty_df, vectors_df, 3))
        == collect_tuples(maxscore.top_k(vectors_df, empty_df, 3))
        == []
    )


@pytest.mark.parametrize("bits", [29, 30, 31, 32, 40, 63])
@pytest.mark.parametrize("k", [5, 300])
def test_maxscore_is_exact_for_weights_of_any_magnitude(bits, k):
    rng = np.random.default_rng(bits)
    large = rng.integers(-(2**bits), 2**bits, (300, 6))
    small = rng.integers(-9, 9, (300, 6))
    matrix = np.where(rng.random((300, 6)) < 0.05, large, small)
    matrix[3, 0] = -(2**bits)
    scores = matrix[:40].astype(object) @ matrix.T.astype(object)
    expected = [
        (query, row, max(-(2**64), min(scores[query, row], 2**64)))
        for query in range(40)
        for row in np.argsort(-scores[query], kind="stable")[:k].tolist()
    ]
    query_vectors = blocks.Vectors(np.arange(40), matrix[:40])
    shard = blocks.Vectors(np.arange(300), matrix)
    assert (
        list(
            zip(
                *(
                    column.tolist()
                    for column in maxscore.search_shard(query_vectors, shard, k, False)
                )
            )
        )
        == expected
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    input_rows = [([0.999, -0.001, 2.0**100, NAN, -INF, None],)]
    (weights,) = evaluate(
        spark, lambda v: maxscore.quantize(v, 64), "v array<float>", input_rows
    )
    assert weights == [63, -1, 2**106, None, None, None]


def test_large_component_raises_only_when_returned_score_overflows(spark):
    embeddings_df = make_vectors_df(spark, [[1, 0], [0.5, 1e18], [0.25, -1], [0, -1]])
    vectors_df = embeddings_df.withColumn(
        "weights", maxscore.quantize(embeddings_df["embedding"], 64)
    )
    hits = maxscore.top_k(
        vectors_df, vectors_df.filter("vec_id IN (0, 3)"), 2, skip_own_id=True
    )
    assert collect_tuples(hits) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 1024),
        (3, 1, 2, 4096),
        (3, 2, 0, 0),
    ]
    with pytest.raises(Exception, match="score of 1 for query 3 fits no long"):
        maxscore.top_k(
            vectors_df, vectors_df.filter("vec_id = 3"), 3, skip_own_id=True
        ).collect()


def test_exact_search_matches_sql_on_shared_embeddings(spark, data_dir):
    assert_matches_sql(
        queries.exact_neighbours(spark, data_dir),
        queries_sql.TOP_QUANTIZED_INNER_PRODUCTS,
        data_dir,
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    unit_vectors = normalize_rows(generate_clustered_vectors(2000)).astype(np.float32)
    graph = router.find_nearest_neighbours(unit_vectors, len(unit_vectors))
    partition_ids = router.partition_graph(
        unit_vectors, graph, 10, np.random.default_rng(0)
    )
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 221
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_router_trained_on_sample_has_high_recall_with_few_probes(spark):
    norms = np.random.default_rng(1).uniform(0.5, 2, (9000, 1))
    matrix = (
        (generate_clustered_vectors(9000) * norms).astype(np.float32).astype(np.float64)
    )
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, matrix.tolist())
    index = LearnedIndex.build(vectors_df, sample_rows=4000)
    assert sum(index.sizes) == len(matrix)
    assert index.probes(index.rows.drop("partition"), 0).count() < 0.25 * len(
        index.sizes
    ) * len(matrix)

    queries_df = vectors_df.filter("vec_id % 50 = 0")
    hits = collect_tuples(
        index.search(queries_df, 10, skip_own_id=True, rows_per_block=500)
    )
    assert (
        index.measure_recall(queries_df, 10, skip_own_id=True)
        == check_hits_and_get_recall(hits, matrix, range(0, 9000, 50), 10)
        >= 0.9
    )
    single_query_hits = collect_tuples(
        index.search(vectors_df.filter("vec_id = 100"), 10, skip_own_id=True)
    )
    assert single_query_hits == [hit for hit in hits if hit[0] == 100]


def test_finds_high_norm_outliers_outside_training_sample(spark):
    matrix = generate_clustered_vectors(20_000)
    matrix[7::400] = 100 * np.random.default_rng(2).normal(size=matrix[7::400].shape)
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors_df = make_vectors_df(spark, matrix.tolist())
    index = LearnedIndex.build(vectors_df, sample_rows=2000)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    for exact, min_recall in ((False, 0.9), (True, 1.0)):
        hits = collect_tuples(
            index.search(queries_df, 20, skip_own_id=True, exact=exact)
        )
        assert (
            check_hits_and_get_recall(hits, matrix, range(0, 20_000, 200), 20)
            >= min_recall
        )


def test_oversized_partitions_are_split_by_child_routers(spark):
    matrix = (
        normalize_rows(np.random.default_rng(0).normal(size=(30_000, 6)))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors_df = make_vectors_df(spark, matrix.tolist())
    index = LearnedIndex.build(
        vectors_df, sample_rows=3000, max_partitions=8, split_above=1000
    )
    assert (
        len(index.sizes) > 48
        and sum(index.sizes) == len(matrix)
        and max(index.sizes) <= 1000
    )
    probes = collect_tuples(
        index.probes(index.rows.filter("id % 150 = 0").drop("partition"), 0),
        "partition",
    )
    assert sum(index.sizes[partition] for (partition,) in probes) < 0.25 * 200 * len(
        matrix
    )
    hits = collect_tuples(
        index.search(vectors_df.filter("vec_id % 150 = 0"), 20, skip_own_id=True)
    )
    assert check_hits_and_get_recall(hits, matrix, range(0, 30_000, 150), 20) >= 0.9


def test_search_probes_partitions_until_it_has_enough_candidates(spark):
    vectors_df = make_vectors_df(spark, generate_clustered_vectors(800).tolist())
    assert (
        LearnedIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"), 900, skip_own_id=True)
        .count()
        == 799
    )


def test_learned_index_handles_edge_case_rows(spark):
    embeddings = [
        [1, 2],
        [-1],
        [],
        None,
        [None, 1],
        [NAN, 1],
        [INF, 0],
        [0, 0],
        [5, 5],
        [0, 1],
        [0, 1],
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, embeddings, ids=[*range(8), None, 9, 9]),
        "id",
        "vector",
        "partition",
    )
    hits = LearnedIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <> 1"), 20, skip_own_id=True
    )
    assert collect_tuples(hits) == [
        (0, 1, 9, 2),
        (0, 2, 9, 2),
        (0, 3, 1, -1),
        (9, 1, 0, 2),
        (9, 2, 1, 0),
    ]
    assert (
        collect_tuples(
            LearnedIndex.build(make_vectors_df(spark, [])).search(vectors_df, 3)
        )
        == []
    )


def test_approximate_search_has_high_recall_on_shared_embeddings(spark, large_data_dir):
    embedding_rows = collect_tuples(
        read_table(spark, large_data_dir, "embeddings"), "vec_id", "embedding"
    )
    matrix = np.array([embedding for _, embedding in embedding_rows])
    hits = collect_tuples(queries.approximate_neighbours(spark, large_data_dir))
    assert check_hits_and_get_recall(hits, matrix, range(0, len(matrix), 20), 20) >= 0.9
