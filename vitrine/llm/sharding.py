"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using DataFrame operations.

Each shard has many virtual nodes on a 64-bit hash ring. A key maps to the next node clockwise and overflows to the
following node if that shard is full. All keys in an arc (the range between two adjacent nodes) share the same probe
sequence, so overflow can be computed from one count per arc, regardless of the number of rows.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.floods import salt_hot_keys
from vitrine.llm.rows import pack_row, unpack_row
from vitrine.operators.ordering import with_running_total

VIRTUAL_NODES = 256
# Limits the number of per-arc counts collected to the driver and of shard assignments broadcast.
MAX_RING_NODES = 2**20
ROWS_PER_BLOCK = 100_000


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring, indexed by ``replica``."""

    position: int
    replica: int
    shard: int


class ShardAssignment(NamedTuple):
    """Maps ``n_rows`` of an arc, starting at offset ``n_before``, to slots in ``shard`` starting at ``first_slot``."""

    arc: int
    n_before: int
    n_rows: int
    shard: int
    first_slot: int


def with_shard(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    row_id: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot`` (the row's index within its shard).

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. With no slack, shard sizes differ by
    at most one. More slack means fewer rows move when shards or rows are added or removed. ``rows`` is scanned
    several times, so it should be materialized.

    Null is treated as a regular key. Rows with the same key start at the same node and overflow as usual. Skewed
    arcs are ranked in blocks, split by a hash of ``row_id``. Rows that also share a ``row_id`` get distinct slots in
    arbitrary order, and are salted across all blocks if they exceed one block. Empty input returns no rows.
    """
    if (
        slack < 0
        or min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
    ):
        raise ValueError(
            f"the ring must have 1 to {MAX_RING_NODES} nodes, and the slack cannot be negative"
        )
    nodes = build_hash_ring(n_shards, virtual_nodes)
    arc_rows = _with_arc(
        pack_row(
            rows,
            position=F.xxhash64(key),
            draw=F.xxhash64(row_id),
            row_id=F.col(row_id),
        ),
        nodes,
    )
    counts_by_arc = dict(arc_rows.groupBy("arc").count().collect())
    counts = [counts_by_arc.get(arc, 0) for arc in range(len(nodes))]
    if max(counts) > rows_per_block:
        arc_rows = salt_hot_keys(arc_rows, "draw", rows_per_block)

    n_blocks = _json_literal(
        [count // rows_per_block + 1 for count in counts], "array<bigint>"
    )
    blocked = arc_rows.withColumn("block", F.pmod("draw", n_blocks[F.col("arc")]))
    ranked = with_running_total(
        blocked, "rank", F.lit(1), ["arc"], ["block", "draw", "row_id"], block_bits=0
    )

    assignments = _create_literal_df(
        rows.sparkSession,
        assign_arcs_to_shards(
            nodes, counts, compute_shard_capacities(sum(counts), n_shards, slack)
        ),
        ShardAssignment._fields,
    )
    relative_rank = F.col("rank") - F.col("n_before")
    matched = ranked.join(F.broadcast(assignments), "arc").filter(
        relative_rank.between(1, F.col("n_rows"))
    )
    result_cols = {
        "shard": F.col("shard").cast("int"),
        "slot": F.col("first_slot") + relative_rank - 1,
    }
    return unpack_row(matched.withColumns(result_cols), *result_cols)


def build_hash_ring(
    n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. A shard's positions do not depend on the other shards."""

    def hash_node(shard: int, replica: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        VirtualNode(hash_node(shard, replica), replica, shard)
        for shard in range(n_shards)
        for replica in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return each shard's row limit, dividing a total capacity of ``(1 + slack) * n_rows`` evenly."""
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def assign_arcs_to_shards(
    nodes: Sequence[VirtualNode], counts: Sequence[int], capacity: Sequence[int]
) -> list[ShardAssignment]:
    """Assign each arc's rows to shards. Every assignment exhausts an arc or fills a shard, which bounds their number.

    All arcs probe their own node first, then those with unassigned rows probe the next, and so on. Lower replica
    numbers take priority, so a full shard rejects the same arcs across runs.
    """
    assignments = []
    load = [0] * len(capacity)
    n_assigned = [0] * len(nodes)
    pending_arcs = sorted(range(len(nodes)), key=lambda arc: nodes[arc].replica)
    for step in range(len(nodes)):
        pending_arcs = [arc for arc in pending_arcs if n_assigned[arc] < counts[arc]]
        for arc in pending_arcs:
            shard = nodes[(arc + step) % len(nodes)].shard
            if n_rows := min(
                counts[arc] - n_assigned[arc], capacity[shard] - load[shard]
            ):
                assignments.append(
                    ShardAssignment(arc, n_assigned[arc], n_rows, shard, load[shard])
                )
                n_assigned[arc] += n_rows
                load[shard] += n_rows
    return assignments


def _with_arc(rows: DataFrame, nodes: Sequence[VirtualNode]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after ``position``.

    The range join is binned on the high bits of ``position``, leaving about two candidate arcs per row.
    """
    bounds = [-(2**63) - 1, *(node.position for node in nodes), 2**63 - 1]
    ranges = [
        (i % len(nodes), lower + 1, upper)
        for i, (lower, upper) in enumerate(pairwise(bounds))
        if lower < upper
    ]
    first_sector, last_sector, row_sector = (
        F.shiftright(name, 64 - len(nodes).bit_length())
        for name in ("first", "last", "position")
    )
    arcs = _create_literal_df(rows.sparkSession, ranges, ["arc", "first", "last"])
    arcs = arcs.withColumn("sector", F.explode(F.sequence(first_sector, last_sector)))
    join_condition = (row_sector == F.col("sector")) & F.col("position").between(
        F.col("first"), F.col("last")
    )
    return rows.join(F.broadcast(arcs), join_condition).select(*rows.columns, "arc")


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], names: Sequence[str]
) -> DataFrame:
    exploded = spark.range(1, numPartitions=1).select(
        F.explode(_json_literal(rows, "array<array<bigint>>")).alias("values")
    )
    return exploded.select(
        *(F.col("values")[i].alias(name) for i, name in enumerate(names))
    )


def _json_literal(values: Sequence, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)
