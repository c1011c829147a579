"""Market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from shelfwright.operators.cooccurrence import collect_basket_items, count_cooccurrences
from shelfwright.operators.graphs import page_rank
from shelfwright.operators.itemsets import find_frequent_itemsets
from shelfwright.operators.joins import lookup
from shelfwright.plans.orders.terms import (
    filter_items_by_orders,
    filter_simple_items,
    exclude_canceled_orders,
)
from shelfwright.runtime.scratch import checkpoint, checkpoint_to_parquet
from shelfwright.sources.shop import Shop


def get_basket_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return distinct, checkpointed rows of `basket` (non-canceled order) and `item` (simple SKU)."""
    lines = filter_simple_items(items).dropna(subset=["sku"]).select("order_id", "sku")
    return checkpoint(
        filter_items_by_orders(exclude_canceled_orders(orders), lines)
        .toDF("basket", "item")
        .distinct()
    )


def encode_skus(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return integer-encoded basket items and a mapping of `number` to `item` and basket `count`.

    A SKU is encoded as its hash, which can be computed without a shuffle. Only the rare SKUs with
    hash collisions need a lookup: they get unique ids outside the hash range.
    """
    sku_hash = F.hash("item")
    has_collision = count("*").over(Window.partitionBy(sku_hash)) > 1
    fallback_id = when(has_collision, 2**31 + monotonically_increasing_id())
    skus = checkpoint_to_parquet(
        basket_items.groupBy("item").count().withColumn("spare", fallback_id)
    )
    collisions = checkpoint_to_parquet(skus.select("item", "spare").dropna())
    sku_id = when(col("item").isNotNull(), coalesce("spare", sku_hash))
    return (
        lookup(basket_items, collisions, "item").select("basket", sku_id.alias("item")),
        skus.select(sku_id.alias("number"), "item", "count"),
    )


def compute_pair_lift(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Compute the lift of SKU pairs that co-occur in at least `min_baskets` baskets.

    Most pairs fall below the threshold, so they are counted as integer ids and decoded afterwards.
    """
    basket_items, skus = encode_skus(basket_items)
    item_lists = collect_basket_items(basket_items)
    basket_count = item_lists.agg(count("basket").cast("double")).scalar()
    support = skus.filter(col("count") >= min_baskets).select(
        "number", struct("item", "count")
    )
    pairs = count_cooccurrences(basket_items, min_baskets, lists=item_lists)
    for side in "ab":
        pairs = lookup(pairs, support.toDF(f"item_{side}", side), f"item_{side}")
    sku_a = least("a", "b")
    sku_b = greatest("a", "b")
    lift = col("baskets") * basket_count / sku_a["count"] / sku_b["count"]
    return pairs.select(sku_a["item"], sku_b["item"], "baskets", lift).toDF(
        "sku_a", "sku_b", "baskets", "lift"
    )


def frequent_bundles(
    basket_items: DataFrame, min_baskets: int, min_share: float
) -> DataFrame:
    """Return the SKU itemsets whose support meets both `min_baskets` and `min_share`."""
    basket_count = basket_items.select("basket").distinct().count()
    min_support_count = max(
        min_baskets, math.ceil(basket_count * Fraction(str(min_share)))
    )
    return find_frequent_itemsets(basket_items, min_support_count).select(
        col("items").alias("skus"), size("items").alias("set_size"), "baskets"
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find SKU pairs that are bought together, for cross-selling and shelf placement."""
    shop = Shop(spark, data_dir)
    return compute_pair_lift(get_basket_items(shop.orders, shop.items), min_baskets)


def frequent_sku_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, min_share: float = 0.001
) -> DataFrame:
    """Find frequent SKU itemsets of any size as candidates for bundles."""
    shop = Shop(spark, data_dir)
    return frequent_bundles(
        get_basket_items(shop.orders, shop.items), min_baskets, min_share
    )


def product_copurchase_rank(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each SKU's PageRank in the co-purchase graph, to guide caching and stocking."""
    shop = Shop(spark, data_dir)
    pairs = count_cooccurrences(get_basket_items(shop.orders, shop.items), min_baskets)
    return page_rank(pairs, iterations, damping).withColumnRenamed("node", "sku")
