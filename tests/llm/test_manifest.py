import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST,
    sort_rows,
    make_df,
    collect_dicts,
    session_settings,
    collect_tuples,
)
from vitrine.llm.manifest import (
    Manifest,
    compute_root_from_proof,
    leaf_digest,
    find_required_nodes,
    proof_digest,
)
from vitrine.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row.get(name) for name in FIELDS]
    return sha256_hex(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def build_tree_levels(nodes):
    return (
        [
            nodes,
            *build_tree_levels(
                [sha256_hex(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
            ),
        ]
        if nodes[1:]
        else [nodes]
    )


def get_siblings(levels, position):
    path_indices = [position // 8**level for level in range(len(levels) - 1)]
    return [
        (nodes[i - i % 8 : i], nodes[i + 1 : i - i % 8 + 8])
        for nodes, i in zip(levels, path_indices)
    ]


def build_reference_proofs(rows):
    """Yield ``(row, leaf, subroot, root, steps)`` for each row, using full in-memory Merkle trees."""

    def sort_key(row):
        return (
            row.get("lang") is not None,
            (row.get("lang") or "").encode(),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
        )

    rows = sorted(rows, key=lambda row: (sort_key(row), leaf_of(row)))
    groups = [
        list(group_rows) for _, group_rows in groupby(rows, lambda row: row.get("lang"))
    ]
    trees = [build_tree_levels(list(map(leaf_of, group_rows))) for group_rows in groups]
    top_tree = build_tree_levels([levels[-1][0] for levels in trees])
    for tree_index, (group_rows, levels) in enumerate(zip(groups, trees)):
        for i, row in enumerate(group_rows):
            yield row, levels[0][i], levels[-1][0], top_tree[-1][0], get_siblings(
                levels, i
            ) + get_siblings(top_tree, tree_index)


def expected_proofs(rows):
    return sort_rows(
        (
            row["doc_id"],
            leaf,
            subroot,
            root,
            sha256_hex(node for left, right in steps for node in left + right),
            root,
        )
        for row, leaf, subroot, root, steps in build_reference_proofs(rows)
    )


def collect_proofs(proofs):
    proof = F.col("proof")
    digest = proof_digest(proof).alias("digest")
    computed_root = compute_root_from_proof(F.col("leaf"), proof).alias("folded")
    return collect_tuples(
        proofs, "doc_id", "leaf", "subroot", "root", digest, computed_root
    )


def generate_rows(sizes):
    ids = iter(random.Random(0).sample(range(-(2**50), 2**50), sum(sizes.values())))
    return [
        {"doc_id": next(ids), "lang": lang, "text": f"text {n}"}
        for lang, size in sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize(
    ("sizes", "leaves_per_partition", "options"),
    [
        (
            {None: 9, "": 1, "Z": 8, "en": 4097, "é": 64, "\uffff": 2, "😀": 65},
            1000,
            {},
        ),
        ({f"l{n}": 1 + n % 3 for n in range(70)}, 7, NO_BROADCAST),
        ({"en": 1}, 4096, {}),
    ],
)
def test_proofs_match_in_memory_reference(spark, sizes, leaves_per_partition, options):
    rows = generate_rows(sizes)
    with session_settings(spark, options):
        proofs = Manifest.build(make_df(spark, "documents", rows), FIELDS).prove(
            leaves_per_partition=leaves_per_partition
        )
        assert collect_proofs(proofs) == expected_proofs(rows)


@settings(max_examples=200, derandomize=True, database=None)
@given(
    st.integers(1, 700).flatmap(
        lambda n: st.tuples(st.just(n), st.sets(st.integers(0, n - 1), min_size=1))
    )
)
def test_fetches_only_siblings_not_derivable_from_local_leaves(case):
    n_leaves, positions = case
    levels = build_tree_levels([str(position) for position in range(n_leaves)])
    siblings = {
        node
        for position in positions
        for left, right in get_siblings(levels, position)
        for node in left + right
    }
    derived = {
        nodes[position // 8**level]
        for position in positions
        for level, nodes in enumerate(levels)
    }
    assert sorted(
        levels[level][i] for level, i in find_required_nodes(positions, n_leaves)
    ) == sorted(siblings - derived)


def test_partition_fetches_few_nodes_for_thousands_of_proofs():
    assert (
        len(list(find_required_nodes(range(12_345, 12_345 + 4096), 8**10))) < 2 * 7 * 10
    )


def test_handles_edge_case_rows_duplicates_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "-", "1:a", generate_text(200_000), "twice", "twice"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[None, None] + [1] * (len(texts) - 2)),
        "row",
        "rank",
        "leaf",
        "tree",
    )
    proofs = Manifest.build(docs, FIELDS, carry=["row", "rank", "leaf"]).prove()
    assert collect_proofs(proofs) == expected_proofs(collect_dicts(docs))
    assert collect_tuples(proofs.select("row", "rank").distinct()) == [("row", "rank")]


def test_empty_table_has_no_root(spark):
    manifest = Manifest.build(make_documents_df(spark, []), FIELDS)
    assert manifest.root() is None and collect_proofs(manifest.prove()) == []


def test_saved_manifest_proves_selected_documents_and_detects_tampering(
    spark, small_data_dir, folder
):
    docs = read_table(spark, small_data_dir, "documents")
    Manifest.build(docs, FIELDS).save(folder)
    manifest = Manifest.load(spark, folder)
    expected = expected_proofs(collect_dicts(docs))
    proofs = manifest.prove(docs.filter("doc_id % 17 = 0").select("doc_id"))
    assert (
        collect_proofs(proofs) == [row for row in expected if row[0] % 17 == 0]
        and manifest.root() == expected[0][3]
    )

    tampered = docs.withColumn(
        "n_chars", F.col("n_chars") + (F.col("doc_id") == 34).cast("int")
    )
    computed_root = compute_root_from_proof(
        leaf_digest(*map(F.col, FIELDS)), F.col("proof")
    )
    assert collect_tuples(
        tampered.join(proofs.select("doc_id", "proof"), "doc_id").filter(
            computed_root != manifest.root()
        ),
        "doc_id",
    ) == [(34,)]
