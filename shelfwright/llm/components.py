"""Connected components of the near-duplicate graph."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfwright.operators.graphs import connected_components
from shelfwright.operators.joins import lookup
from shelfwright.runtime.scratch import ScratchTables

EDGE_BATCH_SIZE = 1_000_000


def with_components(
    df: DataFrame, id_column: str, edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add `component_id` (the minimum reachable id) and `kept` (whether that is the row's own id).

    `df` and `edges` must be materialized. Edges connect `node` values, where a row's `node` is the
    minimum id among its exact duplicates, so exact duplicates never grow the graph. Nodes that
    share an id are also connected.
    """
    node_bounds = df.groupBy(id_column).agg(
        F.min("node").alias("least"), F.max("node").alias("most")
    )
    shared_id_df = lookup(
        df, node_bounds.filter(col("least") < col("most")), id_column, "inner"
    )
    edges = edges.union(scratch.write(shared_id_df.select("node", "least")))
    component = coalesce("component", "node")
    return lookup(df, find_connected_components(edges), "node").select(
        *df.columns,
        component.alias("component_id"),
        component.eqNullSafe(col(id_column)).alias("kept"),
    )


def find_connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each `node` to its `component`, the minimum reachable node. Root nodes are omitted.

    `edges` is a materialized table with two integer columns. Each task contracts its edges into
    star graphs, up to `links_at_once` edges at a time, which shortens paths before any shuffle.
    The stars from all tasks are then merged with joins.
    """
    contract = partial(_contract_edges, links_at_once)
    star_edges = edges.toDF("one", "other").mapInArrow(
        contract, "node long, component long"
    )
    return connected_components(star_edges)


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into `roots`, a union-find array of minimum reachable indices."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(
    at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for endpoints in _portions(batches, at_once):
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_roots(roots, *node_indices.reshape(2, -1))
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "component": nodes[roots][is_non_root]}
        )


def _portions(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[np.ndarray]:
    """Yield edge endpoints as arrays of shape (2, n), with up to `max_edges` edges each."""
    pending, count = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_edges):
            chunk = batch.slice(start, max_edges)
            if count + len(chunk) > max_edges:
                yield np.hstack(pending)
                pending, count = [], 0
            pending.append(np.stack([chunk["one"], chunk["other"]]))
            count += len(chunk)
    if pending:
        yield np.hstack(pending)
