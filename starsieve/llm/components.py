"""Distributed connected components for graphs too large for a single machine.

A graph is represented as *memberships* ``(node, group)``: nodes in the same group are connected,
and a group's id is one of its own nodes. Tasks that find edges convert them to this form with
`edges_to_memberships`, so a clique of n nodes takes only n rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from starsieve.llm.joins import salted_left_join
from starsieve.session import stage

ROWS_PER_BLOCK = 500_000


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest connected node index for each of the ``n_nodes`` nodes."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def edges_to_memberships(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert edges to memberships: the distinct nodes in ascending order, and their groups."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    return nodes, nodes[_find_roots(len(nodes), *np.split(node_indices, 2))]


def _merge_block(block: pa.Table, is_last: bool) -> pa.Table:
    """Merge groups that share a node. The block must contain all memberships of its nodes.

    Each node is emitted with its merged group and marked ``settled``. Other blocks may reference
    the old groups too, so groups that were merged become the nodes of a smaller, next-level graph.
    """
    node, group, rank = (block[name].to_numpy() for name in ("node", "group", "rank"))
    _, group_rows, group_indices = np.unique(
        rank, return_index=True, return_inverse=True
    )
    group_ids = group[group_rows]
    nodes, node_rows, node_indices = np.unique(
        node, return_index=True, return_inverse=True
    )
    root = _find_roots(
        len(group_ids), group_indices, group_indices[node_rows][node_indices]
    )
    propagate = (np.bincount(root)[root] > 1) & (not is_last)
    return pa.table(
        {
            "node": np.concatenate([nodes, group_ids[propagate]]),
            "group": group_ids[
                np.concatenate([root[group_indices[node_rows]], root[propagate]])
            ],
            "settled": np.repeat([True, False], [len(nodes), propagate.sum()]),
        }
    )


def connected_components(
    memberships: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, level: int = 0
) -> DataFrame:
    """Return one row per ``node`` of the materialized memberships, with its component as ``group``.

    Rows are hash-partitioned into blocks by node, never by group, so a huge component causes no
    skew. Merged groups take the id that ranks first in a new pseudo-random order at each level. The
    graph therefore shrinks by a constant factor per level, even for a chain of ascending ids. Each
    level is staged in shared storage.
    """
    n_blocks = math.ceil(memberships.count() / rows_per_block)
    if not n_blocks:
        return memberships.select("node", "group")
    ranked = memberships.select(
        "node",
        "group",
        # For a fixed seed, hashing a single long is a bijection, so no two groups share a rank.
        xxhash64(lit(level), "group").alias("rank"),
        pmod(F.hash(lit(level), "node"), lit(n_blocks)).alias("block"),
    )

    def merge(block: pa.Table) -> pa.Table:
        return _merge_block(block, is_last=n_blocks == 1)

    merged = ranked.groupBy("block").applyInArrow(
        merge, "node long, group long, settled boolean"
    )
    merged = stage(merged, "components")
    settled = merged.where("settled").drop("settled")
    if n_blocks == 1:
        return settled
    next_level = connected_components(
        merged.where("NOT settled"), rows_per_block, level + 1
    )
    joined = salted_left_join(
        settled, next_level.toDF("group", "final"), "group", spread_by="node"
    )
    return stage(
        joined.select("node", coalesce("final", "group").alias("group")), "components"
    )


def with_component_ids(
    rows: DataFrame, id_column: str, memberships: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's component, to materialized rows.

    Rows are connected if they have the same ``node`` or if the memberships connect their nodes.
    """
    members = salted_left_join(
        rows, connected_components(memberships), "node", spread_by=id_column
    )
    members = stage(members.withColumn("group", coalesce("group", "node")), "members")
    component_ids = members.groupBy("group").agg(F.min(id_column).alias("component_id"))
    return salted_left_join(members, component_ids, "group", spread_by=id_column).drop(
        "group"
    )
