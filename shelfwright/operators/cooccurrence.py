"""Exact co-occurrence counts for item pairs in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from shelfwright.operators.groups import top_n_per_group
from shelfwright.operators.joins import lookup, many_to_many_join
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import checkpoint, checkpoint_to_parquet

TILE_SIZE = 512
# Tiles up to this size produce so few pairs that deduplicating them isn't worth a shuffle.
SMALL_TILE_SIZE = 16


def collect_basket_items(
    basket_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each `basket` with its sorted `items`, or null if it has more than `tile_size` items.

    One extra item is enough to detect overflow, so no task shuffles more than `tile_size + 1` items
    of a basket.
    """
    capped_items = top_n_per_group(
        basket_items, ["basket"], [asc_nulls_last("item")], tile_size + 1, "place"
    )
    items_or_null = when(size("items") <= tile_size, col("items"))
    return checkpoint(
        _build_tiles(capped_items, ["basket"]).withColumn("items", items_or_null)
    )


def count_cooccurrences(
    basket_items: DataFrame,
    min_support: int,
    tile_size: int = TILE_SIZE,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose shared `baskets` count is at least `min_support`.

    `basket_items` holds distinct rows of `basket` and `item`, and is read up to twice. Pass `lists`
    to reuse the result of `collect_basket_items` if it has already been computed.

    A very large basket has far more pairs than can reach the threshold. However, any pair that does
    reach it also co-occurs outside the `min_support - 1` largest baskets of each of its items.
    Those baskets are therefore deferred per item, candidate pairs are generated from the remaining
    rows, and the deferred baskets are counted only for those candidates. The remaining items of a
    large basket are paired in tiles to distribute the work across tasks.
    """
    if lists is None:
        lists = collect_basket_items(basket_items, tile_size)
    pairs = _generate_intra_tile_pairs(lists)
    large_baskets = checkpoint_to_parquet(
        lists.filter(isnull("items")).select(col("basket").alias("unlisted"))
    )
    if large_baskets.isEmpty():
        counts = _sum_pair_counts(pairs)
    else:
        is_large_basket = col("basket").eqNullSafe(col("unlisted"))
        large_basket_items = checkpoint(
            basket_items.join(large_baskets, is_large_basket, "left_semi")
        )
        basket_sizes = checkpoint(
            large_basket_items.groupBy("basket").agg(count("*").alias("size"))
        )
        items_with_size = lookup(large_basket_items, basket_sizes, "basket", "inner")
        largest_first = [desc("size"), "basket"]
        deferred = top_n_per_group(
            items_with_size, ["item"], largest_first, min_support - 1, "place"
        )
        deferred = checkpoint(deferred.select("basket", "item"))
        remaining = large_basket_items.join(deferred, ["basket", "item"], "left_anti")
        candidates = checkpoint(
            _sum_pair_counts(
                pairs.union(_generate_tiled_pairs(remaining, basket_sizes, tile_size))
            )
        )
        counts = _add_deferred_basket_counts(candidates, deferred, large_basket_items)
    return counts.filter(col("baskets") >= min_support)


def _build_tiles(basket_items: DataFrame, keys: list[str]) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _generate_intra_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Generate the item pairs within each materialized tile.

    Identical large tiles are expanded once, with their count as `baskets`. Large tiles take few
    bytes but explode into many pairs, so they are repartitioned to the input's partition count.
    """
    is_small = size("items") <= SMALL_TILE_SIZE
    small_tiles = tiles.filter(is_small).select("items", lit(1).alias("baskets"))
    large_tiles = (
        tiles.filter(~is_small).groupBy("items").agg(count("*").alias("baskets"))
    )
    large_tiles = large_tiles.repartition(max(tiles.rdd.getNumPartitions(), 1))
    exploded = small_tiles.union(large_tiles).select(
        "*", posexplode("items").alias("place", "item_a")
    )
    later_items = F.slice("items", col("place") + 2, size("items"))
    return exploded.select("item_a", explode(later_items).alias("item_b"), "baskets")


def _generate_tiled_pairs(
    basket_items: DataFrame, basket_sizes: DataFrame, tile_size: int
) -> DataFrame:
    tile_count = coalesce(ceil(col("size") / tile_size), lit(1))
    tiled_items = lookup(basket_items, basket_sizes, "basket").withColumn(
        "tile", pmod(xxhash64("item"), tile_count)
    )
    tiles = checkpoint(_build_tiles(tiled_items, ["basket", "tile"]))
    earlier_tiles = explode(sequence(lit(0), col("tile") - 1))
    replicated_tiles = tiles.filter(col("tile") > 0).select(
        "basket", col("items").alias("visitors"), earlier_tiles.alias("tile")
    )
    cross_tile_pairs = (
        repartition_without_coalescing(
            replicated_tiles.join(tiles, ["basket", "tile"]),
            "basket",
            "tile",
            col("visitors")[0],
        )
        .select("items", explode("visitors").alias("visitor"))
        .select("visitor", explode("items").alias("item"))
        .select(least("visitor", "item"), greatest("visitor", "item"), lit(1))
    )
    return _generate_intra_tile_pairs(tiles).union(cross_tile_pairs)


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))


def _add_deferred_basket_counts(
    candidates: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    def find_deferred_pairs(item_col: str, partner_col: str) -> DataFrame:
        probes = many_to_many_join(
            candidates.drop("baskets"), deferred.toDF("basket", item_col), item_col
        )
        partner_items = large_basket_items.withColumnRenamed("item", partner_col)
        return probes.join(partner_items, ["basket", partner_col], "left_semi")

    deferred_pairs = (
        find_deferred_pairs("item_a", "item_b")
        .unionByName(find_deferred_pairs("item_b", "item_a"))
        .distinct()
    )
    return _sum_pair_counts(
        candidates.union(deferred_pairs.select("item_a", "item_b", lit(1)))
    )
