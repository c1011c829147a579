"""Near-duplicate clustering with HyperMinHash, verifying every match against the texts.

1. Sketch each text. Texts with identical shingle sets are collapsed into one node.
2. Assign nodes to the same LSH bucket if their registers match across a whole band.
3. Compare each node with one pivot from its largest bucket, which connects a large cluster of
   near-duplicates in linear time.
4. In buckets that still contain multiple components, compare every node outside the largest with
   all members, in tiles of bounded size. This covers every pair in a bucket without materialising
   the pairs or requiring the bucket to fit in one task.

Each comparison first estimates similarity from the sketches. Unless the estimate is well below the
threshold, the exact similarity is then computed from the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwright.llm.components import find_connected_components, with_components
from shelfwright.llm.frames import (
    explode_slices,
    repartition_and_sort,
    select_id_and_text,
    lean_writes,
    hash_to_slice,
)
from shelfwright.llm.shingle_matching import SKETCH_SCHEMA, TILE_KEYS, ShingleMatcher
from shelfwright.operators.joins import broadcast_if_small, lookup
from shelfwright.runtime.scratch import ScratchTables, checkpoint_to_parquet

# Approximate maximum number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 128
TILE_SHINGLES = 400_000

_EDGE_SCHEMA = "one long, other long"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept` per row.

    Documents are linked if their word shingle sets (see `words`) have a Jaccard similarity of at
    least `threshold`. There are no false positives; a pair exactly at the threshold is missed with
    a probability of about `hyperminhash.MAX_FALSE_NEGATIVE_RATE`. A text with fewer than
    `shingle_size` words forms a single shingle.

    Texts that are null or have no words are never linked. Nor are rows with a null id, which are
    kept with a null component. Rows sharing an id are treated as one document, linked through any
    of its texts. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_size must be positive, and threshold above 0 and at most 1"
        )
    matcher = ShingleMatcher(shingle_size, Fraction(str(threshold)))

    @arrow_udf(SKETCH_SCHEMA)
    def sketch(texts: pa.Array) -> pa.Array:
        return matcher.sketch(texts)

    def add_sketch_columns(texts: DataFrame) -> DataFrame:
        return texts.withColumn("sketch", sketch("text")).select(
            *texts.columns, "sketch.*"
        )

    texts = select_id_and_text(documents).withColumnRenamed("doc_id", "node")
    with lean_writes(documents.sparkSession), ScratchTables(
        documents.sparkSession
    ) as scratch:
        sketches = scratch.write(add_sketch_columns(texts).drop("text", "registers"))
        valid_sketches = sketches.filter(
            col("node").isNotNull() & (col("n_shingles") > 0)
        )
        shingle_sets = scratch.write(_deduplicate_shingle_sets(valid_sketches))
        members = scratch.write(_find_candidate_buckets(shingle_sets))
        nodes = members.select("node").distinct()
        candidates = texts.join(
            broadcast_if_small(nodes, nodes.count()), "node", "left_semi"
        )
        candidates = scratch.write(add_sketch_columns(candidates.dropna().distinct()))
        edges = _BucketMatcher(matcher, candidates, scratch, tile_documents).links(
            members
        )
        canonical_nodes = shingle_sets.filter("copied").select(
            "digest", col("node").alias("first")
        )
        doc_nodes = lookup(sketches, canonical_nodes, "digest").select(
            col("node").alias("doc_id"),
            "n_shingles",
            when(col("first") < col("node"), col("first")).otherwise(col("node")),
        )
        doc_nodes = scratch.write(doc_nodes.toDF("doc_id", "n_shingles", "node"))
        return checkpoint_to_parquet(
            with_components(doc_nodes, "doc_id", edges, scratch).drop("node")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken by the smallest non-null text.
    All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, shingle_size, threshold).dropna(
        subset="doc_id"
    )
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = checkpoint_to_parquet(
        id_counts.filter(~col("kept") | (col("count") > 1))
    )
    n_duplicate_ids, n_tied_ids = duplicate_ids.agg(
        count("*"), count_if("kept")
    ).first()
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated_df = rows.join(duplicate_ids, "doc_id", "left_anti")
    if n_tied_ids:
        tied_groups = rows.join(
            duplicate_ids.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        tie_breaker = struct(isnull("row.text"), "row.text", to_json("row"))
        deduplicated_df = deduplicated_df.union(
            tied_groups.agg(min_by("row", tie_breaker))
        )
    return deduplicated_df.select("row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        (count("*") > 1).alias("copied"),
        any_value("n_shingles").alias("n_shingles"),
        any_value("bands").alias("bands"),
    )


def _find_candidate_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Find the initial buckets, like `_find_unresolved_buckets` with one component per node."""
    members = shingle_sets.select(
        explode("bands").alias("bucket"), "node", "n_shingles"
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("members"), F.min("node").alias("pivot")
    )
    candidates = lookup(
        members, bucket_stats.filter(col("members") > 1), "bucket", "inner"
    )
    return candidates.withColumns({"component": col("node"), "largest": col("pivot")})


@dataclass(frozen=True)
class _BucketMatcher:
    """Finds similarity edges within buckets. `candidates` holds each member's text and sketch."""

    matcher: ShingleMatcher
    candidates: DataFrame
    scratch: ScratchTables
    tile_documents: int

    def links(self, unresolved_df: DataFrame) -> DataFrame:
        """Return enough edges to connect all similar nodes that share a bucket.

        Pivot rounds repeat while many tile comparisons remain and each round halves them. Their
        edges are returned as one star graph per component, so no path is traversed twice.
        """
        edge_dfs, previous_comparisons = [], float("inf")
        while True:
            edge_dfs.append(
                find_connected_components(
                    self.scratch.write(self._pivot_links(unresolved_df))
                )
            )
            component_mapping = edge_dfs[-1].toDF("component", "into")
            members = lookup(unresolved_df, component_mapping, "component").select(
                "bucket",
                "node",
                "n_shingles",
                coalesce("into", "component").alias("component"),
            )
            unresolved_df = self.scratch.write(
                _find_unresolved_buckets(members, seed=len(edge_dfs))
            )
            n_rows, n_comparisons = unresolved_df.agg(
                count("*"), zeroifnull(F.sum("outsiders"))
            ).first()
            if (
                n_comparisons <= n_rows * self.tile_documents
                or n_comparisons > previous_comparisons / 2
            ):
                break
            previous_comparisons = n_comparisons
        if n_rows:
            edge_dfs.append(self.scratch.write(self._tile_links(unresolved_df)))
        return reduce(DataFrame.union, edge_dfs)

    def _pivot_links(self, unresolved_df: DataFrame) -> DataFrame:
        """Link components by comparing each node outside the largest component with one pivot."""
        probes = unresolved_df.filter(col("component") != col("largest"))
        best_pivot = F.max(struct("members", "pivot", "largest")).alias("best")
        pairs = (
            probes.groupBy("node", "component").agg(best_pivot).select("*", "best.*")
        )
        payload = struct("n_shingles", "registers", "text")
        # Join the pivot first, so pairs end up partitioned by probe and hot pivots don't skew them.
        for side, node_col, component_col in (
            ("other", "pivot", "largest"),
            ("one", "node", "component"),
        ):
            payload_df = self.candidates.select(
                col("node").alias(node_col), payload.alias(side)
            )
            pairs = lookup(pairs, payload_df, node_col, "inner")
            pairs = pairs.withColumn(
                side, col(side).withField("component", col(component_col))
            )
        return pairs.select("one", "other").mapInArrow(
            self.matcher.link_pairs, _EDGE_SCHEMA
        )

    def _tile_links(self, unresolved_df: DataFrame) -> DataFrame:
        """Link components by comparing each node outside the largest one with its whole bucket."""

        def count_slices(doc_count_col: str, shingle_count_col: str) -> Column:
            required_slices = (
                col(doc_count_col) / self.tile_documents,
                col(shingle_count_col) / TILE_SHINGLES,
            )
            return ceil(greatest(*required_slices))

        def assign_tiles(
            df: DataFrame, probe_slice: Column, member_slice: Column, is_probe: bool
        ):
            columns = (
                "bucket",
                probe_slice,
                member_slice,
                lit(is_probe),
                "node",
                "component",
            )
            return df.select(*columns).toDF(*TILE_KEYS, "is_probe", "node", "component")

        n_probe_slices = count_slices("outsiders", "outsider_shingles")
        n_member_slices = count_slices("members", "shingles")
        probes = unresolved_df.filter(col("component") != col("largest"))
        tiles = assign_tiles(
            probes,
            hash_to_slice("node", n_probe_slices),
            explode_slices(n_member_slices),
            is_probe=True,
        )
        tiles = tiles.union(
            assign_tiles(
                unresolved_df,
                explode_slices(n_probe_slices),
                hash_to_slice("node", n_member_slices),
                False,
            )
        )
        tiles = lookup(tiles, self.candidates.drop("text"), "node", "inner")
        screened_schema = tiles.drop("n_shingles", "registers", "bands").schema
        tiles = repartition_and_sort(tiles, TILE_KEYS, "is_probe").mapInArrow(
            self.matcher.screen_tiles, screened_schema
        )
        tiles = lookup(tiles, self.candidates, ["node", "digest"], "inner")
        return repartition_and_sort(tiles, TILE_KEYS, "is_probe").mapInArrow(
            self.matcher.link_tiles, _EDGE_SCHEMA
        )


def _find_unresolved_buckets(members: DataFrame, seed: int) -> DataFrame:
    """Return the members of buckets with multiple components, joined with bucket statistics.

    `outsiders` counts the members outside the `largest` component, from which `pivot` is sampled.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("members"),
        F.sum("n_shingles").alias("shingles"),
        min_by("node", xxhash64("node", lit(seed))).alias("pivot"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("members").alias("members"),
        F.sum("shingles").alias("shingles"),
        F.max(struct("members", "component", "shingles", "pivot")).alias("top"),
    )
    bucket_stats = bucket_stats.select(
        "bucket",
        "members",
        "shingles",
        "top.pivot",
        col("top.component").alias("largest"),
        (col("members") - col("top.members")).cast("double").alias("outsiders"),
        (col("shingles") - col("top.shingles")).alias("outsider_shingles"),
    )
    return lookup(members, bucket_stats.filter(col("outsiders") > 0), "bucket", "inner")
