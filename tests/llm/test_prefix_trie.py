"""All conversations in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    sort_rows,
    get_executed_plan,
    session_settings,
    collect_tuples,
)
from vitrine.llm.prefix_trie import build_trie, with_turn_position
from vitrine.sources.tables import read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_STATS_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def expected_node_stats(conversations):
    """Compute per-node statistics by enumerating all prefixes of ``{conv_id: [(role, text), ...]}``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0d]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (len(ids) - 1) * n_words

    def build_stats_row(prefix, ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = (
            hashlib.sha256(terminal_ids.encode()).hexdigest() if terminal_ids else None
        )
        return (
            ids[0],
            len(prefix),
            parent,
            len(ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
            digest,
        )

    return sort_rows(build_stats_row(*node) for node in ids_by_prefix.items())


def collect_node_stats(trie):
    return collect_tuples(
        trie.nodes.join(trie.end_digests(), "node", "left"), *NODE_STATS_COLUMNS
    )


def make_turns_df(spark, conversations, step=1):
    rows = [
        (conv_id, step * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def generate_branching_conversations(n_conversations, max_turns):
    """Generate conversations that each share a prefix with an earlier one, so the trie branches at every depth."""
    rng = random.Random(max_turns)
    conversations = [[("user", f"turn {n}") for n in range(max_turns)]]
    while len(conversations) < n_conversations:
        suffix = [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "b b", ""]))
            for _ in range(rng.randint(0, 12))
        ]
        conversations.append(
            (rng.choice(conversations)[: rng.randint(1, max_turns)] + suffix)[
                :max_turns
            ]
        )
    return dict(zip(rng.sample(range(-(2**40), 2**40), n_conversations), conversations))


@pytest.mark.parametrize(
    ("longest", "page_bits", "settings"),
    [(15, 10, {}), (16, 10, NO_BROADCAST), (37, 2, {})],
)
def test_trie_matches_brute_force_prefix_enumeration(
    spark, longest, page_bits, settings
):
    conversations = generate_branching_conversations(200, longest)
    with session_settings(spark, settings):
        trie = build_trie(
            make_turns_df(spark, conversations, step=1000), page_bits=page_bits
        )
        assert collect_node_stats(trie) == expected_node_stats(conversations)


def test_handles_heavily_duplicated_and_very_long_conversations(spark):
    long_conv = [("user", f"turn {n}") for n in range(2500)]
    conversations = {n: [("user", "hello there")] for n in range(-5000, 5000)} | {
        7000: long_conv,
        7001: long_conv[:2048],
    }
    nodes = {
        row[:2]: row[2:]
        for row in collect_node_stats(build_trie(make_turns_df(spark, conversations)))
    }
    assert len(nodes) == 2502 and nodes[-5000, 0] == (
        None,
        10_002,
        2,
        2,
        2 * 9999 + 2 * 2048,
        None,
    )
    assert (
        nodes[-5000, 1][-1]
        == hashlib.sha256(",".join(map(str, range(-5000, 5000))).encode()).hexdigest()
    )
    assert [nodes[7000, depth][4] for depth in range(1, 2501)] == [
        2 * max(2049 - d, 0) for d in range(1, 2501)
    ]


def test_handles_edge_case_turns_and_extra_columns(spark):
    long_text = generate_text(200_000)
    rows = [
        *[(1, None, None, None), (1, -(2**63), "user", long_text)],
        *[
            (2, 5, "", ""),
            (2, 2**62, "user", long_text),
            (2, 2**62 + 1, "user", f"{long_text}."),
        ],
        *[(3, 0, "user", "twice")] * 2,
        *[(4, 0, "us", "ertwice"), (None, 0, "user", "nobody's")],
        *[
            (conv_id, i, "user", text)
            for conv_id in (5, 6)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "place", "symbol", "node", "_turn"
    )
    edge_case_turns = [("user", text or "") for text in EDGE_CASE_TEXTS]
    prefix = [("", ""), ("user", long_text)]
    expected = {
        1: prefix,
        2: [*prefix, ("user", f"{long_text}.")],
        3: [("user", "twice")] * 2,
        4: [("us", "ertwice")],
    }
    trie = build_trie(
        turns, spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id int")
    )
    assert collect_node_stats(trie) == expected_node_stats(
        expected | {0: [], 5: edge_case_turns, 6: edge_case_turns}
    )


def test_positions_of_timestamp_numbered_turns_use_nested_blocks(spark):
    turns = spark.range(300).selectExpr(
        "id % 2 AS conv_id", "if(id = 0, NULL, id * 1000000007) AS turn"
    )
    ranked = with_turn_position(turns)
    assert get_executed_plan(ranked).count("Window [") > get_executed_plan(
        with_turn_position(turns.filter("turn < 10"))
    ).count("Window [")
    assert collect_tuples(ranked, "turn", "place") == [
        (n * 1000000007 or None, n // 2 + 1) for n in range(300)
    ]


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    turns = spark.createDataFrame(
        [
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
        ],
        TURNS_SCHEMA,
    )
    assert collect_tuples(build_trie(turns).nodes, "depth", "n_convs", "n_ends") == [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 2),
    ]


def test_words_split_on_ascii_whitespace_only_and_small_nodes_avoid_python_udf(spark):
    texts = [
        "",
        " " * 100_000,
        ".",
        " a\tb\nc\x0bd\x0ce\rf  ",
        "a\xa0b\x85c\u2028d\x1ce\x00f",
        "\U0001f600 $1 \\",
    ]
    trie = build_trie(make_turns_df(spark, {1: [("user", text) for text in texts]}))
    assert collect_tuples(trie.nodes, "depth", "n_tokens") == list(
        enumerate([0, 0, 0, 1, 6, 1, 3])
    )
    assert "MapInArrow" not in get_executed_plan(trie.end_digests())


def test_empty_turns_yield_at_most_a_root_node(spark):
    empty_turns = spark.createDataFrame([], TURNS_SCHEMA)
    assert collect_node_stats(build_trie(empty_turns)) == []
    assert collect_node_stats(
        build_trie(empty_turns, spark.range(2).toDF("conv_id"))
    ) == expected_node_stats({0: [], 1: []})


def test_trie_matches_reference_on_sample_conversations(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations")
    conversations = defaultdict(list)
    for conv_id, _, role, text in collect_tuples(
        turns, "conv_id", "turn", "role", "text"
    ):
        conversations[conv_id].append((role, text))
    assert collect_node_stats(build_trie(turns)) == expected_node_stats(conversations)
