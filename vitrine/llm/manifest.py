"""A Merkle manifest for a dataset: a root hash that commits to every row, and a short inclusion proof per row.

The rows of each group, such as a language, form the leaves of one tree, and the roots of those trees form the leaves
of a top tree. Each level hashes up to ``ARITY`` consecutive nodes into a parent, until only the root remains.

Proofs are based on the Octopus multiproof (Aumasson and Endignoux, 2018). Each partition identifies the nodes it
cannot compute from its own leaves, fetches them in a single join, computes the shared interior nodes and emits its
leaves' proofs. A node near the root is therefore shuffled once per partition rather than once per leaf.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.rows import unpack_row
from vitrine.operators.columns import column
from vitrine.operators.ordering import with_row_number, with_running_total
from vitrine.operators.skew import join_lookup, get_shuffle_partitions
from vitrine.session import ship_package
from vitrine.sources.tables import write_tables
from vitrine.storage import stage

ARITY = 8
LEAVES_PER_PARTITION = 4096

# Number of tree levels that a task builds in one pass over a run of consecutive nodes.
_LEVELS_PER_PASS = 4
_TOP_TREE = -1
_NODE_KEY_COLUMNS = ("tree", "level", "position")
_NODES_SCHEMA = pa.schema(
    {**dict.fromkeys((*_NODE_KEY_COLUMNS, "width"), pa.int64()), "digest": pa.string()}
)
_REQUESTS_SCHEMA = pa.schema(
    dict.fromkeys(("partition", *_NODE_KEY_COLUMNS), pa.int64())
)
_PROOF_STEP_TYPE = pa.struct(dict.fromkeys(("left", "right"), pa.list_(pa.string())))
_PROOFS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("leaf", "subroot", "root"), pa.string()),
        "proof": pa.list_(_PROOF_STEP_TYPE),
    }
)

NodeKey = tuple[int, int, int]


def leaf_digest(*fields: Column) -> Column:
    """Return the SHA-256 hex digest of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""

    def add_length_prefix(value: Column) -> Column:
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(
        F.concat(*(add_length_prefix(field.cast("string")) for field in fields)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and its ``proof``. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(
            F.concat_ws("", step["left"], node, step["right"]), 256
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 digest of all siblings in a proof, ordered by level and then from left to right."""
    return F.sha2(
        F.concat_ws(
            "",
            F.transform(
                proof, lambda step: F.concat_ws("", step["left"], step["right"])
            ),
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest of ``n_trees`` Merkle trees: ``leaves`` with their ``row`` and global ``rank``, and other ``nodes``.

    Each node is keyed by ``tree``, ``level`` and ``position``, and stores its ``digest`` and its level's ``width``.
    """

    leaves: DataFrame
    nodes: DataFrame
    n_trees: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        fields: Sequence[str],
        group_col: str = "lang",
        key_col: str = "doc_id",
        carry: Sequence[str] = (),
    ) -> Manifest:
        """Build a manifest over ``fields`` in one scan, retaining only ``key_col``, ``group_col`` and ``carry``.

        Leaves are sorted by group, key and digest in ascending order, with nulls first and strings compared bytewise.
        Duplicate rows each get a leaf. Null and empty values hash differently, and values are never truncated.
        Other columns are ignored. An empty table has no root and no proofs.
        """
        ship_package(df.sparkSession)
        row_struct = F.struct(*map(column, dict.fromkeys((key_col, group_col, *carry))))
        hashed = df.select(
            row_struct.alias("row"), leaf_digest(*map(column, fields)).alias("digest")
        )
        ranked = with_row_number(
            hashed, "rank", [F.col("row")[group_col], F.col("row")[key_col], "digest"]
        )
        # Wrap the join key in a struct to make the join null-safe.
        ranked = ranked.withColumn(
            "group", F.struct(F.col("row")[group_col].alias("name"))
        )

        sizes = ranked.groupBy("group").agg(
            F.min("rank").alias("first"), F.count("*").alias("width")
        )
        trees = stage(
            with_running_total(
                sizes, "tree", F.lit(1), [], ["first"], initial=F.lit(-1)
            ),
            "manifest-trees",
        )
        n_trees, max_width = trees.agg(F.count("*"), F.max("width")).first()
        leaf_cols = {
            "level": F.lit(0).cast("bigint"),
            "position": F.col("rank") - F.col("first"),
        }
        leaves = join_lookup(ranked, trees, ["group"], salt_by=["rank"]).withColumns(
            leaf_cols
        )

        subtrees = _with_ancestors(leaves, max_width or 0)
        top_cols = {
            "tree": F.lit(_TOP_TREE),
            "level": F.lit(0),
            "position": F.col("tree"),
            "width": F.lit(n_trees),
        }
        subroots = subtrees.where("width = 1").withColumns(
            {name: col.cast("bigint") for name, col in top_cols.items()}
        )
        nodes = subtrees.where("level > 0").union(_with_ancestors(subroots, n_trees))
        return cls(leaves.select("row", "rank", *_NODES_SCHEMA.names), nodes, n_trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest from ``path``. Generating proofs does not require the original dataset."""
        leaves, nodes = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes")
        )
        return cls(
            leaves,
            nodes,
            nodes.where((F.col("tree") == _TOP_TREE) & (F.col("level") == 0)).count(),
        )

    def save(self, path: str) -> None:
        """Create or replace the ``leaves`` and ``nodes`` tables under ``path``."""
        write_tables(path, {"leaves": self.leaves, "nodes": self.nodes})

    def root(self) -> str | None:
        """Return the root digest to publish, or None if the manifest is empty."""
        root_row = self.nodes.where(
            (F.col("tree") == _TOP_TREE) & (F.col("width") == 1)
        ).first()
        return root_row and root_row["digest"]

    def prove(
        self,
        keys_df: DataFrame | None = None,
        leaves_per_partition: int = LEAVES_PER_PARTITION,
    ) -> DataFrame:
        """Generate inclusion proofs for all rows, or only those matching a row of ``keys_df`` on all of its columns.

        Returns the retained columns and adds or replaces ``leaf``, the group's ``subroot``, ``root`` and ``proof``.
        A proof lists the ``left`` and ``right`` siblings at each level from the leaf to the root.
        """
        spark, leaves, n_trees = self.leaves.sparkSession, self.leaves, self.n_trees
        ship_package(spark)
        if keys_df is not None:
            join_key = F.struct(
                *(F.col("row")[name].alias(name) for name in keys_df.columns)
            )
            leaves = leaves.join(
                keys_df.select(F.struct("*").alias("wanted")),
                join_key == F.col("wanted"),
                "left_semi",
            )
        leaves = leaves.withColumn(
            "partition", F.expr(f"rank div {leaves_per_partition:d}")
        )

        def build_requests(partition_leaves: pa.Table) -> pa.Table:
            return _build_node_requests(partition_leaves, n_trees)

        leaf_positions = leaves.select("partition", "tree", "position", "width")
        requests = leaf_positions.groupBy("partition").applyInArrow(
            build_requests, from_arrow_schema(_REQUESTS_SCHEMA)
        )
        all_nodes = self.leaves.unionByName(self.nodes, allowMissingColumns=True)
        all_nodes = all_nodes.select(
            *_NODE_KEY_COLUMNS, F.col("digest").alias("sibling")
        )
        fetched = join_lookup(
            stage(requests, "manifest-requests"),
            all_nodes,
            _NODE_KEY_COLUMNS,
            salt_by=["partition"],
        )

        # Proofs are much larger than their inputs, so set the task count explicitly rather than by input size.
        leaves_df, siblings_df = (
            df.repartition(get_shuffle_partitions(spark), "partition")
            for df in (leaves, fetched)
        )
        schema = StructType([leaves.schema["row"], *from_arrow_schema(_PROOFS_SCHEMA)])
        cogrouped = leaves_df.groupBy("partition").cogroup(
            siblings_df.groupBy("partition")
        )
        return unpack_row(
            cogrouped.applyInArrow(partial(_build_proofs, n_trees=n_trees), schema),
            *_PROOFS_SCHEMA.names,
        )


def find_required_nodes(
    positions: Collection[int], width: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(level, position)`` for the minimal set of siblings needed to compute the root from the given leaves."""
    known = set(positions)
    for level, level_width in enumerate(_level_widths(width)):
        parents = {position // ARITY for position in known}
        yield from (
            (level, pos)
            for parent in parents
            for pos in _child_positions(parent, level_width)
            if pos not in known
        )
        known = parents


def _with_ancestors(leaves: DataFrame, max_width: int) -> DataFrame:
    """Return the leaves and all their ancestors. Each pass shuffles only the top level of the previous pass."""
    nodes = frontier = leaves.select(_NODES_SCHEMA.names)
    for level in range(0, len(_level_widths(max_width)), _LEVELS_PER_PASS):
        runs = frontier.where((F.col("level") == level) & (F.col("width") > 1))
        runs = runs.withColumn(
            "run", F.expr(f"position div {ARITY**_LEVELS_PER_PASS}")
        ).groupBy("tree", "run")
        frontier = stage(
            runs.applyInArrow(_compute_ancestors, from_arrow_schema(_NODES_SCHEMA)),
            "manifest-nodes",
        )
        nodes = nodes.union(frontier)
    return nodes


def _compute_ancestors(run: pa.Table) -> pa.Table:
    run = run.sort_by("position")
    tree, level, start, width = (
        run[name][0].as_py() for name in (*_NODE_KEY_COLUMNS, "width")
    )
    digests, ancestors = run["digest"].to_pylist(), []
    for _ in _level_widths(width)[:_LEVELS_PER_PASS]:
        digests = [_parent_digest(children) for children in batched(digests, ARITY)]
        level, start, width = level + 1, start // ARITY, -(-width // ARITY)
        ancestors += [
            (tree, level, position, width, digest)
            for position, digest in enumerate(digests, start)
        ]
    return _to_arrow_table(ancestors, _NODES_SCHEMA)


def _build_node_requests(leaves: pa.Table, n_trees: int) -> pa.Table:
    trees = _group_by_tree(leaves)
    trees[_TOP_TREE, n_trees] = {tree: row for row, (tree, _) in enumerate(trees)}
    partition = leaves["partition"][0].as_py()
    missing = (
        (partition, tree, *node)
        for (tree, width), positions in trees.items()
        for node in find_required_nodes(positions, width)
    )
    return _to_arrow_table(list(missing), _REQUESTS_SCHEMA)


def _build_proofs(leaves: pa.Table, fetched: pa.Table, *, n_trees: int) -> pa.Table:
    node_keys = zip(*(fetched[name].to_pylist() for name in _NODE_KEY_COLUMNS))
    multiproof = _Multiproof(dict(zip(node_keys, fetched["sibling"].to_pylist())), [])
    digests = leaves["digest"].to_pylist()
    subroots = {}
    paths = {}
    for (tree, width), rows in _group_by_tree(leaves).items():
        subroots[tree], paths[tree] = multiproof.climb(
            tree, width, {pos: digests[row] for pos, row in rows.items()}
        )
    root, top_paths = multiproof.climb(_TOP_TREE, n_trees, subroots)

    trees = leaves["tree"].to_pylist()
    positions = leaves["position"].to_pylist()
    step_idx = pa.array(
        [paths[tree][pos] + top_paths[tree] for tree, pos in zip(trees, positions)],
        pa.list_(pa.int32()),
    )
    proofs = pa.ListArray.from_arrays(
        step_idx.offsets,
        pa.array(multiproof.steps, _PROOF_STEP_TYPE).take(step_idx.values),
    )
    columns = [
        leaves["row"],
        leaves["digest"],
        [subroots[tree] for tree in trees],
        [root] * len(leaves),
        proofs,
    ]
    return pa.table(columns, ["row", *_PROOFS_SCHEMA.names])


@dataclass(frozen=True)
class _Multiproof:
    """A partition's ``fetched`` sibling nodes and the distinct ``steps`` shared by its proofs."""

    fetched: Mapping[NodeKey, str]
    steps: list[tuple[list[str], list[str]]]

    def climb(
        self, tree: int, width: int, digests: Mapping[int, str]
    ) -> tuple[str, dict[int, list[int]]]:
        """Return the tree's root and the proof step indices for each leaf in ``digests``, hashing each node once."""
        paths: dict[int, list[int]] = {position: [] for position in digests}
        for level, level_width in enumerate(_level_widths(width)):
            parent_digests = {}
            step_by_position = {}
            leaves_per_node = ARITY**level
            for parent in {position // ARITY for position in digests}:
                child_positions = _child_positions(parent, level_width)
                children = [
                    digests.get(pos) or self.fetched[tree, level, pos]
                    for pos in child_positions
                ]
                parent_digests[parent] = _parent_digest(children)
                for i, pos in enumerate(child_positions):
                    if pos in digests:
                        step_by_position[pos] = len(self.steps)
                        self.steps.append((children[:i], children[i + 1 :]))
            for position, path in paths.items():
                path.append(step_by_position[position // leaves_per_node])
            digests = parent_digests
        return digests[0], paths


def _group_by_tree(leaves: pa.Table) -> dict[tuple[int, int], dict[int, int]]:
    """Group leaves by ``(tree, width)``, mapping each leaf position to its row index."""
    trees = defaultdict(dict)
    leaf_positions = zip(
        *(leaves[name].to_pylist() for name in ("tree", "width", "position"))
    )
    for row, (tree, width, position) in enumerate(leaf_positions):
        trees[tree, width][position] = row
    return trees


def _level_widths(width: int) -> list[int]:
    """Return the number of nodes at each level from the leaves up, excluding the root."""
    return [width, *_level_widths(-(-width // ARITY))] if width > 1 else []


def _child_positions(parent: int, width: int) -> range:
    return range(parent * ARITY, min((parent + 1) * ARITY, width))


def _parent_digest(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
