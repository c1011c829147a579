"""Cluster near-duplicate embeddings with a subspace pigeonhole join that has no false negatives.

Identical vectors are collapsed into one node with a count. The distinct vectors are rotated and
split into blocks (see `subspaces`). Each block is range-joined on a grid whose cell count grows
with the number of vectors per label, and skewed cells are split into tiles. Each tile verifies its
own candidates and emits only edge counts and a spanning forest, so pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log2,
    md5,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwright.llm.components import with_components
from shelfwright.llm.frames import (
    explode_slices,
    repartition_and_sort,
    extend_schema,
    hash_to_slice,
)
from shelfwright.llm.subspaces import CELL_KEYS, TILE_KEYS, SubspaceJoin
from shelfwright.llm.vectors import filter_valid_vectors
from shelfwright.operators.joins import lookup
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import ScratchTables, checkpoint_to_parquet

VECTORS_PER_CELL = 4096


def cluster_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_size: int = 8,
    cell_vectors: int = VECTORS_PER_CELL,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the minimum reachable id) and `kept` per row.

    Two rows are linked if they have the same `label` and their `embedding` values have the same
    dimension and a double-precision cosine similarity of at least `threshold`. The other parameters
    only affect performance: a cell holds about `cell_vectors` vectors, and a tile holds twice as
    many on each side of the join.

    A row has no links if its id or label is null, or its vector is null, zero or contains a null or
    non-finite element. Rows with a null id are kept, with a null component. Each row counts as a
    separate vector, so duplicate rows link to each other; rows with the same id share a component.
    Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    join = SubspaceJoin(threshold, block_size, seed)
    with ScratchTables(embeddings.sparkSession) as scratch:
        nodes = scratch.write(_deduplicate_vectors(embeddings, join, cell_vectors))
        tiles = repartition_and_sort(
            _build_tiles(nodes, join, 2 * cell_vectors, scratch), TILE_KEYS
        )
        matches = tiles.mapInArrow(
            join.join_tiles, "node long, variant long, links long, root long"
        )
        matches = scratch.write(matches)
        edge_counts = matches.groupBy("node", "variant").agg(
            F.sum("links").alias("links")
        )
        degrees = lookup(nodes, edge_counts, ["node", "variant"]).select(
            "digest", "node", (col("copies") - 1 + zeroifnull("links")).alias("n_links")
        )
        df = embeddings.select(
            col("vec_id").cast("long").alias("vec_id"), _vector_digest()
        )
        df = lookup(df, degrees.filter(col("n_links") > 0), "digest").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            coalesce("node", "vec_id").alias("node"),
        )
        edges = matches.select("node", "root")
        return checkpoint_to_parquet(
            with_components(scratch.write(df), "vec_id", edges, scratch).drop("node")
        )


def _hash_columns(*columns: Column | str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if `vec_id` is null."""
    return when(col("vec_id").isNotNull(), _hash_columns("label", "embedding")).alias(
        "digest"
    )


def _deduplicate_vectors(
    embeddings: DataFrame, join: SubspaceJoin, cell_vectors: int
) -> DataFrame:
    """Return one row per distinct vector in each `space` (label and dimension), with grid depth.

    `node` is the vector's minimum id, and `variant` distinguishes vectors that share that id.
    """
    valid_df = filter_valid_vectors(embeddings, "label", _vector_digest()).filter(
        col("label").isNotNull()
    )
    nodes = valid_df.groupBy(
        "digest", _hash_columns("label", "dimensions").alias("space"), "dimensions"
    )
    nodes = nodes.agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        any_value("embedding").alias("embedding"),
    )
    depth = greatest(ceil(log2(count("*") / cell_vectors)), lit(0)).cast("int")
    depths = nodes.groupBy("space").agg(depth.alias("depth"))
    nodes = lookup(nodes, depths, "space", "inner").withColumn(
        "variant", xxhash64("digest")
    )
    return repartition_without_coalescing(nodes, "digest").mapInArrow(
        join.rotate, extend_schema(nodes, "rotated binary")
    )


def _build_tiles(
    nodes: DataFrame, join: SubspaceJoin, tile_size: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each vector to tiles: as a probe in all cells in range, as a target in its own cell."""

    def assign_cells(df: DataFrame) -> DataFrame:
        schema = extend_schema(df, "block long, cell long, at_home boolean")
        return df.mapInArrow(join.place, schema)

    cells = assign_cells(
        nodes.select("space", "dimensions", "depth", "rotated")
    ).groupBy(*CELL_KEYS)
    cells = cells.agg(
        ceil(count("*") / tile_size).alias("probe_slices"),
        greatest(ceil(count_if("at_home") / tile_size), lit(1)).alias("home_slices"),
    )
    skewed_cells = scratch.write(cells.filter(col("probe_slices") > 1))
    df = lookup(assign_cells(nodes.drop("digest")), skewed_cells, CELL_KEYS)
    df = df.fillna(1, ["probe_slices", "home_slices"])
    probe_flags = when(col("at_home"), lit([True, False])).otherwise(lit([True]))
    is_probe = col("is_probe")
    probe_slices = col("probe_slices")
    home_slices = col("home_slices")
    df = df.withColumn("is_probe", explode(probe_flags))
    df = df.withColumn(
        "copy", explode_slices(when(is_probe, home_slices).otherwise(probe_slices))
    )
    slice_columns = {
        "probe_slice": when(is_probe, hash_to_slice("variant", probe_slices)).otherwise(
            col("copy")
        ),
        "home_slice": when(is_probe, col("copy")).otherwise(
            hash_to_slice("variant", home_slices)
        ),
    }
    payload_columns = (
        "is_probe",
        "at_home",
        "node",
        "variant",
        "copies",
        "rotated",
        "embedding",
    )
    return df.withColumns(slice_columns).select(*TILE_KEYS, *payload_columns)
