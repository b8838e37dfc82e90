"""Connected components over (node, group) memberships, where a group connects all its members.

Groups are never expanded into all member pairs, so cost is linear in group size. Each iteration
is staged to shared storage, and the algorithm runs until convergence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage

TASK_EDGES = 500_000

_BATCHES_HELD = 50
_JOINS_PER_STAGE = 8


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each node's component (minimum node ID) and its size. Null groups add no edges."""
    group_members = memberships.filter("group IS NOT NULL")
    representatives = group_members.groupBy("group").agg(F.min("node").alias("other"))
    nodes = memberships.select("node").distinct().withColumn("target", col("node"))
    return _label_components(
        _resolve_merge_chains(
            [
                nodes,
                *_contract_graph(skew_join(group_members, representatives, ["group"])),
            ]
        )
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute connected components from (``node``, ``other``) edges, omitting isolated nodes."""
    empty_merges = edges.select("node", col("other").alias("target")).limit(0)
    return _label_components(
        _resolve_merge_chains(_contract_graph(edges) or [empty_merges])
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Return a ``node`` to ``target`` mapping per iteration, for nodes that still have an edge.

    Each iteration assigns random priorities and merges every node into the lowest-priority node
    reachable within an edge partition. This shrinks even a long chain by a constant factor, so
    the number of iterations is logarithmic at worst (randomised contraction; Bögeholz,
    Brand and Todor, 2020).
    """
    edges, merges = _normalize_edges(edges), []
    while num_edges := edges.count():
        coalesced = edges.coalesce(math.ceil(num_edges / TASK_EDGES))
        merges.append(
            stage(_select_merge_targets(coalesced, seed=len(merges)), "merges")
        )
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", merges[-1]), "other", merges[-1]
            )
        )
    return merges


def _label_components(roots: DataFrame) -> DataFrame:
    roots = stage(roots, "roots")
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(roots, components, ["target"]).drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return stage(edges.filter("node <> other").select(endpoints).distinct(), "edges")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_type = dict(edges.dtypes)["node"]
    priorities = [
        xxhash64(lit(seed), column).alias(f"{column}_priority")
        for column in edges.columns
    ]
    candidates = edges.select("*", *priorities).mapInArrow(
        _find_local_merge_targets,
        f"node {node_type}, priority bigint, target {node_type}",
    )
    best_candidate = F.min(struct("priority", "target"))
    return candidates.groupBy("node").agg(best_candidate["target"].alias("target"))


def _find_local_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's lowest-priority reachable node within a bounded buffer of edge batches."""
    while buffer := list(islice(batches, _BATCHES_HELD)):
        edges = pa.Table.from_batches(buffer)
        node_ids = pa.concat_arrays(edges["node"].chunks + edges["other"].chunks)
        priorities = np.concatenate([edges["node_priority"], edges["other_priority"]])
        codes = node_ids.dictionary_encode().indices.to_numpy()
        first_indices = np.unique(codes, return_index=True)[1]
        priority_order = np.argsort(priorities[first_indices], kind="stable")
        node_indices = first_indices[priority_order]
        root_indices = node_indices[
            _find_component_roots(
                np.argsort(priority_order)[codes].reshape(2, -1), len(node_indices)
            )
        ]
        yield pa.record_batch(
            [
                node_ids.take(node_indices),
                priorities[root_indices],
                node_ids.take(root_indices),
            ],
            names=["node", "priority", "target"],
        )


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, for nodes indexed from 0."""
    roots = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_merged"))
    relabelled = skew_join(rows, lookup, [column], "left")
    return relabelled.withColumn(column, coalesce("_merged", column)).drop("_merged")


def _resolve_merge_chains(merges: list[DataFrame]) -> DataFrame:
    """Find each node's root by composing the merge mappings, starting from the last and smallest."""
    roots = merges[-1]
    for num_joins, mapping in enumerate(reversed(merges[:-1]), start=1):
        roots = _relabel_nodes(mapping, "target", roots)
        if num_joins % _JOINS_PER_STAGE == 0:
            roots = stage(roots, "roots")
    return roots
