"""Graph algorithms as iterative joins, checkpointed to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from shelfwright.operators.joins import lookup
from shelfwright.runtime.scratch import ScratchTables, checkpoint

ITERATIONS_PER_CHECKPOINT = 5


def cluster_by_shared_values(node_values: DataFrame) -> DataFrame:
    """Return the `cluster` of each linked node, identified by the cluster's smallest node.

    `node_values` holds rows of `node` and `value`. Nodes that share a value are linked
    transitively, without generating all node pairs. Each value is represented by its smallest node,
    and only representatives connected through a common node enter the graph.
    """
    with ScratchTables(node_values.sparkSession) as scratch:
        node_values = scratch.write(node_values)
        representatives = (
            node_values.groupBy("value")
            .agg(
                F.min("node").alias("representative"),
                F.max("node").alias("last_holder"),
            )
            .filter(col("representative") < col("last_holder"))
        )
        links = lookup(node_values, representatives, "value", "inner")
        links = checkpoint(links.select("node", "representative").distinct())
    anchors = links.groupBy("node").agg(F.min("representative").alias("anchor"))
    edges = lookup(links, anchors, "node").select("representative", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "anchor")
    return lookup(anchors, components, "anchor").select(
        "node", coalesce("component", "anchor").alias("cluster")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, omitting that node's own row.

    `edges` has two columns. Large-star and small-star steps alternate (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), so even a long chain converges in few iterations.
    """
    src, dst = map(col, edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    with ScratchTables(edges.sparkSession) as scratch:
        current_edges = scratch.write(oriented_edges.distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.write(_small_star(_large_star(current_edges)))
        return checkpoint(current_edges.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    rewired = lookup(edges, min_neighbours, "low").select(
        "high", coalesce("lower", "low").alias("low")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    rewired = lookup(edges, min_neighbours, "high").select(
        leaf.alias("high"), col("lowest")
    )
    return rewired.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("leaf"), count("*").alias("links")
    )
    return degrees.filter((col("leaf") == 1) & (col("links") > 1)).isEmpty()


def find_roots(parent_edges: DataFrame) -> DataFrame:
    """Return each node's root (`end`) and its distance from that root (`steps`).

    `parent_edges` has one row of `node` and `parent` per node, and a root is a node without a row.
    Both outputs are null if the path leads into a cycle. Pointer jumping doubles the distance
    covered in each iteration. Any unresolved chain with a root resolves at least one node per
    iteration, so an iteration that resolves none means only cycles remain.
    """
    initial_paths = parent_edges.select("node", "parent", lit(1).cast("long")).toDF(
        "node", "end", "steps"
    )
    with ScratchTables(parent_edges.sparkSession) as scratch:
        paths = scratch.write(initial_paths.withColumn("arrived", lit(False)))
        unresolved_count = paths.count()
        while unresolved_count:
            next_hops = paths.toDF("end", "next_end", "next_steps", "next_arrived")
            extended = lookup(paths.filter(~col("arrived")), next_hops, "end").select(
                "node",
                coalesce("next_end", "end").alias("end"),
                (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
                coalesce("next_arrived", lit(True)).alias("arrived"),
            )
            paths = scratch.write(paths.filter("arrived").union(extended))
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter(~col("arrived")).count(),
            )
            if unresolved_count == previous_count:
                break
        resolved_cols = [
            when(col("arrived"), col(name)).alias(name) for name in ("end", "steps")
        ]
        return checkpoint(paths.select("node", *resolved_cols))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning `node`, `neighbours` and `score`.

    `edges` lists each edge once, as its two nodes and its weight. Scores sum to 1.
    """
    src, dst, weight = map(col, edges.columns)
    both_directions = array(
        struct(src.alias("node"), dst.alias("target")),
        struct(dst.alias("node"), src.alias("target")),
    )
    with ScratchTables(edges.sparkSession) as scratch:
        directed_edges = scratch.write(
            edges.select(inline(both_directions), weight.alias("weight"))
        )
        # Edges are symmetric, so a node's degrees can be computed in the inflow aggregation too.
        degree_aggs = [
            count("*").alias("neighbours"),
            F.sum("weight").alias("strength"),
        ]
        nodes = scratch.write(directed_edges.groupBy("node").agg(*degree_aggs))
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        inflow = F.sum(col("score") * col("weight") / col("strength"))
        for iteration in range(1, iterations + 1):
            scores = (
                lookup(directed_edges, scores, "node", "inner")
                .groupBy(col("target").alias("node"))
                .agg(
                    *degree_aggs,
                    ((1 - damping) * uniform_score + damping * inflow).alias("score")
                )
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = scratch.write(scores)
        return checkpoint(scores.select("node", "neighbours", "score"))
