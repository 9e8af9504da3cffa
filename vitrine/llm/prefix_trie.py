"""A trie of conversation prefixes, used to measure how many tokens a prefix cache would save.

The trie is built by van Emde Boas (1975) recursion. Every sequence is split at half the depth, and each split point
(a cut) is identified by the hash of its prefix. The upper halves form the upper trie, and the lower halves form a
forest under each cut. All halves are split again in parallel until only single turns remain. Each forest's totals
are then added to the nodes above its cut. Every descendant of a node belongs to exactly one such forest, so a trie
of depth ``d`` needs ``log d`` splits per turn instead of one pass per level.

Splitting needs no shuffle, and shared prefixes merge by partial aggregation, however many conversations share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.operators.ordering import (
    BLOCK_BITS,
    choose_sparse_levels,
    with_running_total,
)
from vitrine.operators.skew import join_lookup
from vitrine.session import ship_package
from vitrine.storage import stage

# Each row holds at most 2 ** PAGE_BITS turns of a conversation.
PAGE_BITS = 10

_NODE_ID_DIGITS = 32
_DIGESTS_PER_BATCH = 10_000
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose ``nodes`` has one row per distinct prefix. ``ends`` maps each ``conv_id`` to its terminal ``node``.

    ====================================  ===========================================================================
    ``node``, ``parent``                  128-bit ids; the root has no turns and no parent
    ``conv_id``, ``parent_conv_id``       the smallest id sharing the prefix; with ``depth``, locates the turn's text
    ``depth``, ``n_tokens``               the number of turns, and the word count of the last turn
    ``n_convs``, ``n_ends``               the number of conversations with this prefix, and of those ending here
    ``n_children``, ``n_leaves``          the number of direct children, and of leaves in the subtree
    ``saved_tokens``                      the subtree's total of words saved by processing each node only once
    ====================================  ===========================================================================
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal ``node``: the hash of its ascending, comma-separated decimal ids.

        Up to ``2 ** BLOCK_BITS`` conversation ids are hashed in a single row in the JVM. For hot nodes with more, the
        ids are serialized in parallel, in chunks of at most that size, and then hashed incrementally in order.
        """
        ship_package(self.ends.sparkSession)
        hot_nodes = stage(
            self.ends.groupBy("node").count().filter(F.col("count") > 2**BLOCK_BITS),
            "trie-crowds",
        )
        regular_ends, hot_ends = (
            join_lookup(self.ends, hot_nodes, ["node"], ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        ids_csv = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        digests = regular_ends.groupBy("node").agg(
            F.sha2(ids_csv, 256).alias("ends_sha256")
        )
        if hot_nodes.isEmpty():
            return digests
        chunks = hot_ends.groupBy(
            "node", F.shiftright("conv_id", BLOCK_BITS).alias("piece")
        ).agg(ids_csv.alias("ids"))
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        return digests.union(
            sorted_chunks.mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
        )


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, page_bits: int = PAGE_BITS
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. ``conversations`` adds any ``conv_id`` without turns.

    Two turns are equal if their role and full text match, treating null as empty. A null ``turn`` sorts first.
    Duplicate rows count as separate turns, and ties on ``turn`` are broken by hash. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if page_bits < 1:
        raise ValueError(f"a page must hold at least two turns, not 2 ** {page_bits}")
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    serialized_turn = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    symbol = _symbol(_hash(serialized_turn), _count_words(text))
    hashed_turns = stage(
        turns.select(conv_id, "turn", symbol).dropna(subset="conv_id"), "trie-turns"
    )

    ids = hashed_turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id))
    # Every sequence starts with the same empty symbol, whose node is the root.
    roots = (
        ids.dropna()
        .distinct()
        .select("conv_id", F.lit(0).alias("place"), _symbol(F.lit(""), F.lit(0)))
    )
    sequences = (
        with_turn_position(hashed_turns, "symbol").drop("turn").unionByName(roots)
    )
    (max_turns,) = hashed_turns.groupBy("conv_id").count().agg(F.max("count")).first()

    edges = stage(
        _split_into_edges(sequences, (max_turns or 0).bit_length(), page_bits),
        "trie-steps",
    )
    return PrefixTrie(
        _merge_into_nodes(edges),
        edges.filter(F.size("cuts_below") == 0).select("conv_id", "node"),
    )


def with_turn_position(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add ``place``, the one-based position in the conversation, ordered by ``turn`` (nulls first) and ``tiebreakers``.

    Long conversations are numbered across multiple tasks, even when ``turn`` values are sparse, such as timestamps.
    """
    keyed = turns.withColumn(
        "_turn", F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63)))
    )
    order_by = ["_turn", "turn", *tiebreakers]
    levels = choose_sparse_levels(turns, "turn")
    return with_running_total(
        keyed, "place", F.lit(1), ["conv_id"], order_by, upper_levels=levels
    ).drop("_turn")


def _split_into_edges(
    sequences: DataFrame, height_bits: int, page_bits: int
) -> DataFrame:
    """Split sequences of ``(conv_id, place, symbol)``, at most ``2 ** height_bits`` long, into one edge per symbol.

    Each edge has ``node`` and ``parent`` ids, ``cuts_above`` (the cuts whose forests contain it) and ``cuts_below``
    (the cuts where its sequence continues into a lower forest). Cuts at page boundaries are computed by recursing on
    the sequences of page hashes.
    """
    sorted_symbols = F.sort_array(F.collect_list(F.struct("place", "symbol")))["symbol"]
    pages = sequences.groupBy(
        "conv_id", F.shiftright("place", page_bits).alias("page")
    ).agg(sorted_symbols.alias("symbols"))
    page_hash = _hash(F.concat_ws(",", "symbols.digest"))
    if height_bits > page_bits:
        pages = stage(pages, "trie-pages")
        page_sequences = pages.select(
            "conv_id", F.col("page").alias("place"), _symbol(page_hash, F.lit(0))
        )
        page_edges = _split_into_edges(
            page_sequences, height_bits - page_bits, page_bits
        ).withColumnRenamed("place", "page")
        segments = pages.join(page_edges.drop("n_tokens"), ["conv_id", "page"])
    else:
        no_cuts = F.array().cast("array<binary>")
        id_columns = {"parent": F.lit(None).cast("binary"), "node": F.unhex(page_hash)}
        segments = pages.withColumns(
            {**id_columns, "cuts_above": no_cuts, "cuts_below": no_cuts}
        )
    edges = _bisect_segments(
        segments.withColumn("place", F.shiftleft("page", page_bits)),
        2 ** min(height_bits, page_bits),
    )
    n_tokens = F.col("symbols")[0]["n_tokens"].alias("n_tokens")
    return edges.select(
        "conv_id", "place", "parent", "node", n_tokens, "cuts_above", "cuts_below"
    )


def _bisect_segments(segments: DataFrame, height: int) -> DataFrame:
    """Recursively bisect segments of up to ``height`` symbols. A full segment runs from ``parent`` to ``node``."""
    if height == 1:
        return segments
    half, cut = height // 2, F.col("cut")
    upper = F.slice("symbols", 1, half)
    lower = F.slice("symbols", half + 1, half)
    has_lower = F.size("symbols") > half

    def build_segment(**overrides: Column) -> Column:
        names = ("place", "symbols", "parent", "node", "cuts_above", "cuts_below")
        return F.struct(
            *(overrides.get(name, F.col(name)).alias(name) for name in names)
        )

    cuts_below = F.when(has_lower, F.concat("cuts_below", F.array(cut))).otherwise(
        F.col("cuts_below")
    )
    halves = F.array(
        build_segment(symbols=upper, node=cut, cuts_below=cuts_below),
        build_segment(
            symbols=lower,
            parent=cut,
            place=F.col("place") + half,
            cuts_above=F.concat("cuts_above", F.array(cut)),
        ),
    )
    cut_id = F.when(
        F.size("symbols") >= half,
        F.unhex(_hash(F.concat_ws(",", F.hex("parent"), upper["digest"]))),
    )
    with_cut = segments.withColumn("cut", evaluate_once(cut_id))
    return _bisect_segments(
        with_cut.select(
            "conv_id", F.inline(F.slice(halves, 1, has_lower.cast("int") + 1))
        ),
        half,
    )


def _merge_into_nodes(edges: DataFrame) -> DataFrame:
    """Aggregate identical edges into nodes, and roll up subtree totals from the forests below each node."""
    n_convs = F.col("n_convs")
    node_metrics = {
        "n_leaves": (F.col("n_ends") == n_convs).cast("bigint"),
        "saved_tokens": (n_convs - 1) * F.col("n_tokens"),
    }
    merged = edges.groupBy(
        "node", "parent", F.col("place").alias("depth"), "n_tokens", "cuts_above"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(F.size("cuts_below") == 0).alias("n_ends"),
    )
    nodes = stage(merged.withColumns(node_metrics), "trie-nodes")

    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    forest_totals = (
        nodes.select(F.explode("cuts_above").alias("cut"), *_TOTAL_COLUMNS)
        .groupBy("cut")
        .agg(*sums)
    )
    node_cuts = edges.select("node", F.explode("cuts_below").alias("cut")).distinct()
    descendant_totals = join_lookup(
        node_cuts, forest_totals, ["cut"], salt_by=["node"]
    ).select("node", *_TOTAL_COLUMNS)
    children = nodes.select(F.col("parent").alias("node"), F.lit(1).alias("child"))
    contributions = (
        nodes.select("node", *_TOTAL_COLUMNS)
        .union(descendant_totals)
        .unionByName(children, allowMissingColumns=True)
    )
    subtree_totals = contributions.groupBy("node").agg(
        F.count("child").alias("n_children"), *sums
    )

    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    with_parents = join_lookup(
        nodes.drop("cuts_above", *_TOTAL_COLUMNS),
        parents,
        ["parent"],
        salt_by=["node"],
        how="left",
    )
    output_columns = (
        "conv_id",
        "parent_conv_id",
        "depth",
        "n_tokens",
        "n_convs",
        "n_ends",
        "n_children",
        *_TOTAL_COLUMNS,
    )
    return with_parents.join(subtree_totals, "node").select(
        "node", "parent", *output_columns
    )


def _symbol(digest: Column, n_tokens: Column) -> Column:
    return F.struct(
        digest.alias("digest"), n_tokens.cast("bigint").alias("n_tokens")
    ).alias("symbol")


def _count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace, replacing each with a dot to avoid allocating a string per word."""
    return (
        F.octet_length(F.regexp_replace(F.concat(text, F.lit(" .")), r"\s*+\S++", "."))
        - 1
    )


def _hash(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, _NODE_ID_DIGITS)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (node, compute_digest(chunks)) for node, chunks in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*digest_batch)], ["node", "ends_sha256"]
        )
