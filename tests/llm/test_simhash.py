import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST,
    evaluate_on_texts,
    get_executed_plan,
    session_settings,
    collect_tuples,
)
from vitrine.llm import golay, queries, simhash
from vitrine.llm.components import connected_components
from vitrine.session import ship_package
from vitrine.sources.tables import read_table


def fingerprint_of(text, n_words=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + n_words]
        for i in range(max(len(words) - n_words + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def generate_near_duplicates(n, seed):
    words = generate_text(400, seed).split()
    rng = random.Random(seed)
    return [
        " ".join([*words[:i], "edit", *words[i + 1 :]])
        for i in rng.sample(range(400), n)
    ]


def test_words_one_bit_apart_share_a_nearby_codeword():
    words = np.random.default_rng(0).integers(2**23, size=20_000)
    codewords = golay.nearby_codewords(words)
    assert Counter(len(set(row)) for row in codewords.tolist()).keys() == {1, 6}
    for bit in range(23):
        assert (
            (golay.nearby_codewords(words ^ 1 << bit)[:, :1] == codewords)
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("max_distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_max_distance_share_a_key(max_distance):
    rng = np.random.default_rng(max_distance)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(64, size=(8000, max_distance)), axis=1
    )
    fingerprints = rng.integers(-(2**63), 2**63, size=len(flip_masks))
    keys = [
        set(zip(*np.array(golay.fuzzy_keys(batch, max_distance)).tolist()))
        for batch in (fingerprints, fingerprints ^ flip_masks)
    ]
    assert len({row for row, _ in keys[0] & keys[1]}) == len(flip_masks)


def test_random_fingerprints_have_few_key_collisions():
    _, keys = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, size=20_000), 3
    )
    assert len(keys) < 60 * 20_000 and len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize("n_words", [1, 3])
def test_fingerprints_match_reference(spark, n_words):
    ship_package(spark)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a b c d",
        "É é",
        "x y z " * 12_000 + generate_text(40_000),
    ]
    actual = evaluate_on_texts(
        spark, lambda text: simhash.fingerprint(text, n_words), texts
    )
    assert [value % 2**64 for value in actual] == [
        fingerprint_of(text, n_words) for text in texts
    ]


def test_skewed_keys_preserve_connected_components(spark):
    rng = random.Random(0)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(30), 5))
        for centre in (0, -77)
        for _ in range(400)
    }
    edges = find_pairs_within_distance({value: value for value in fingerprints})
    expected = sorted(
        (node, root)
        for node, root in reference_components(fingerprints, edges).items()
        if node != root
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert (
            collect_tuples(
                connected_components(
                    simhash.find_near_duplicate_edges(
                        fingerprints_df, 3, rows_per_block=40
                    )
                )
            )
            == expected
        )
    assert 100 < len(expected) < len(fingerprints) - 10


def test_long_path_and_star_graphs_converge_across_partitions(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((node, 5000) for node in range(1000, 1500))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_tuples(connected_components(edges_df))
    assert actual == [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in [*range(1001, 1500), 5000]),
    ]


def test_deduplication_keeps_one_document_per_group(spark):
    texts = [
        *generate_near_duplicates(60, seed=1),
        *[generate_text(50)] * 100,
        *(generate_text(50, seed) for seed in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    component_ids = reference_components(
        range(len(texts)),
        find_pairs_within_distance(dict(enumerate(map(fingerprint_of, texts)))),
    )
    docs = make_documents_df(spark, texts)
    with session_settings(spark, NO_BROADCAST):
        assert collect_tuples(
            simhash.near_duplicate_groups(docs), "doc_id", "component_id"
        ) == sorted(component_ids.items())
        deduplicated_df = simhash.drop_near_duplicates(docs)
        assert (
            "Exchange"
            not in get_executed_plan(deduplicated_df).partition("SortMergeJoin")[0]
        )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(component_ids.values()))
    ]
    assert sum(component_ids[doc_id] != doc_id for doc_id in range(60)) > 30


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    docs = make_documents_df(
        spark, ["a", "a", "a", "b", "c", "c"], ids=[None, 7, 7, 7, None, None]
    )
    docs = with_conflicting_columns(docs, "fingerprint", "member", "rank", "row")
    groups = collect_tuples(
        simhash.near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, None), (None, 7), (7, 7), (7, 7), (7, 7)]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text", "rank") == [
        (None, "c", "rank"),
        (7, "a", "rank"),
        (7, "b", "rank"),
    ]


def test_identical_rows_are_partially_deduplicated_before_shuffle(spark):
    docs = make_documents_df(
        spark,
        [*[generate_text(30, 0)] * 3001, generate_text(30, 1)],
        ids=[*[5] * 3000, 6, 7],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs.repartition(4))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(deduplicated_df).partition("LeftSemi")[2],
    )
    assert collect_tuples(deduplicated_df, "doc_id") == [(5,), (7,)]


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert (
        collect_tuples(simhash.near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_edges(
            spark.range(1).select(F.col("id").alias("fingerprint")), 6
        )


def test_groups_match_brute_force_on_shared_documents(spark, data_dir):
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: fingerprint_of(text) for doc_id, text in docs}
    component_ids = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_tuples(queries.near_duplicates(spark, data_dir)) == expected
