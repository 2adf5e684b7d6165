"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, first, row_number

from statecourse.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from statecourse.llm.words import mix64
from statecourse.sources.scratch import materialise

MAX_EDGES_PER_BATCH = 2**20

_SMALL_STAR_SIZE = 64


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``edges`` must have two non-null integer columns. In each iteration, every task contracts its edges, in
    bounded batches, into stars around local roots. Each node stays in the star with the smallest root and is
    replaced by that root in its other stars. Every star then takes the minimum of these as its new root. This
    combines hooking with pointer jumping, so the number of iterations is logarithmic in the path length. A huge
    component remains split into many small stars that share only their root, so it never lands in a single task.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, edge_batch in enumerate(
            _rebatch_edges(batches, links_at_once)
        ):
            nodes, roots, piece_ids = _split_large_stars(*local_components(edge_batch))
            contraction_ids = np.full(
                len(nodes), TaskContext.get().partitionId() << 32 | batch_index
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": roots,
                    "contraction": contraction_ids,
                    "piece": piece_ids,
                }
            )

    def contract_edges(partitioned_edges: DataFrame) -> DataFrame:
        # Sort the edges so that a retried task produces the same stars.
        sorted_edges = partitioned_edges.select("root", "node").sortWithinPartitions(
            "root", "node"
        )
        return sorted_edges.mapInArrow(
            contract_partition,
            "node bigint, root bigint, contraction bigint, piece bigint",
        )

    stars = contract_edges(edges.toDF("node", "root").hint("rebalance", "root"))
    star_keys = ["root", "contraction", "piece"]
    node_window = Window.partitionBy("node").orderBy(star_keys)
    star_window = Window.partitionBy(star_keys)
    assignment_cols = {
        "least": first("root").over(node_window),
        "stays": row_number().over(node_window) == 1,
    }
    members = explode(
        expr("if(stays OR node = root, array(node, least), array(least))")
    )
    while True:
        assigned = materialise(stars.withColumns(assignment_cols))
        if assigned.filter("least < root").isEmpty():
            return assigned.filter("stays").selectExpr("node", "root AS component")
        rerooted = assigned.withColumn("new_root", F.min("least").over(star_window))
        stars = contract_edges(
            rerooted.select(members, "new_root").toDF("node", "root")
        )


def _rebatch_edges(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack(batch.columns).astype(np.int64))
        if sum(map(len, buffer)) >= rows:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return nodes, nodes[parent]


def _split_large_stars(
    nodes: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition each large star into about sqrt(size) pieces, replicating its root to every piece."""
    unique_roots, star_ids, sizes = np.unique(
        roots, return_inverse=True, return_counts=True
    )
    n_pieces = np.minimum(
        np.sqrt(sizes).astype(np.int64), 1 + sizes // _SMALL_STAR_SIZE
    )
    offsets = lengths_to_offsets(n_pieces)
    is_leaf = nodes != roots
    leaf_pieces = (mix64(nodes.view(np.uint64)).view(np.int64) % n_pieces[star_ids])[
        is_leaf
    ]
    replica_stars = offsets_to_segment_ids(offsets)
    replicas = unique_roots[replica_stars]
    replica_pieces = np.arange(len(replica_stars)) - offsets[replica_stars]
    return (
        np.append(nodes[is_leaf], replicas),
        np.append(roots[is_leaf], replicas),
        np.append(leaf_pieces, replica_pieces),
    )
