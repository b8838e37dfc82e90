"""Shortest paths over a bipartite graph of (node, group) memberships.

Nodes and groups are both vertices, so a group is never expanded into pairs of members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage_with_metrics, stage_result

EDGES_PER_TASK = 500_000

_BATCHES_HELD = 50
_ENDPOINT_COLUMNS = ("node", "group")
_LABEL_STEP = 1 << 32
_UNREACHED_LABEL = 1 << 62


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, hops, source) for each reachable node, breaking ties by the smallest source.

    Searches from all sources at once. In each iteration, every task propagates the best known
    labels across its local edges, advancing at least one step and often many along a chain. Edges
    of settled vertices are then dropped, and the search ends when no label improves.
    """
    return stage_result(
        memberships.sparkSession,
        "nearest",
        lambda: _run_multi_source_search(memberships, sources),
    )


def _run_multi_source_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    memberships = memberships.distinct()
    shared_groups = (
        memberships.groupBy("group").count().filter("count > 1").select("group")
    )
    edges = skew_join(memberships, shared_groups, ["group"], "left_semi")
    edges = edges.selectExpr("'n' || node AS node", "'g' || group AS group")
    labels = sources.distinct().selectExpr(
        "'n' || node AS vertex", "struct(0L AS steps, node AS source) AS label"
    )
    for iteration in count():
        for endpoint in _ENDPOINT_COLUMNS:
            edges = skew_join(
                edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint], "left"
            )
        is_unsettled = (
            least("node_label.steps", "group_label.steps", lit(iteration)) == iteration
        )
        edges, edge_metrics = stage_with_metrics(
            edges.filter(is_unsettled), "ties", F.count("*").alias("n")
        )
        updates = edges.coalesce(
            math.ceil((edge_metrics["n"] + 1) / EDGES_PER_TASK)
        ).mapInArrow(_propagate_labels, "vertex string, steps long, source string")
        updates = updates.selectExpr(
            "vertex", "struct(steps, source) AS label", "true AS improved"
        )
        best_labels = labels.unionByName(updates, allowMissingColumns=True).groupBy(
            "vertex"
        )
        best_labels = best_labels.agg(
            F.min("label").alias("label"), F.max("improved").alias("improved")
        )
        labels, update_metrics = stage_with_metrics(
            best_labels, "labels", F.count("improved").alias("n")
        )
        labels = labels.drop("improved")
        edges = edges.select(*_ENDPOINT_COLUMNS)
        if not update_metrics["n"]:
            break
    return labels.filter("vertex LIKE 'n%'").selectExpr(
        "substr(vertex, 2) AS node", "int(label.steps DIV 2) AS hops", "label.source"
    )


def _propagate_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield improved labels, comparing them as packed (steps, source rank) integers; lower is better."""
    while buffered := list(islice(batches, _BATCHES_HELD)):
        edges = pa.Table.from_batches(buffered)
        endpoints = pa.concat_arrays(
            edges["node"].chunks + edges["group"].chunks
        ).dictionary_encode()
        labels = pa.concat_arrays(
            edges["node_label"].chunks + edges["group_label"].chunks
        )
        steps, source_names = labels.flatten()
        sources = source_names.drop_null().unique().sort()
        packed_labels = pc.add(
            pc.multiply(steps, _LABEL_STEP), pc.index_in(source_names, sources)
        )
        current_labels = np.empty(len(endpoints.dictionary), np.int64)
        current_labels[endpoints.indices] = packed_labels.fill_null(_UNREACHED_LABEL)
        best_labels = _relax_edges(current_labels, endpoints.indices.to_numpy())
        improved_indices = np.flatnonzero(best_labels < current_labels)
        steps, ranks = np.divmod(best_labels[improved_indices], _LABEL_STEP)
        columns = [
            endpoints.dictionary.take(improved_indices),
            steps,
            sources.take(ranks),
        ]
        yield pa.record_batch(columns, names=["vertex", "steps", "source"])


def _relax_edges(labels: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Relax edges until the labels converge. Edges pair the two halves of ``endpoints`` by index."""
    labels = labels.copy()
    order = np.argsort(endpoints)
    offsets = np.searchsorted(endpoints[order], np.arange(len(labels) + 1)).astype(
        np.int32
    )
    adjacency = pa.ListArray.from_arrays(
        offsets, np.roll(endpoints, len(endpoints) // 2)[order]
    )
    frontier = np.flatnonzero(labels < _UNREACHED_LABEL)
    while len(frontier):
        neighbours = adjacency.take(frontier)
        targets = neighbours.flatten().to_numpy()
        parent_labels = labels[frontier][neighbours.value_parent_indices()]
        is_improved = parent_labels + _LABEL_STEP < labels[targets]
        np.minimum.at(
            labels, targets[is_improved], parent_labels[is_improved] + _LABEL_STEP
        )
        frontier = np.unique(targets[is_improved])
    return labels
