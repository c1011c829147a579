"""Mine frequent itemsets by extending prefixes one item at a time."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfwright.operators.joins import lookup
from shelfwright.runtime.scratch import ScratchTables, checkpoint


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the sorted `items` and `baskets` count of each frequent itemset of two or more items.

    An itemset is frequent if it appears in at least `min_support` baskets. `basket_items` holds
    distinct rows of `basket` and `item`, and is read twice. Baskets are pruned to their frequent
    items, which number at most the input row count divided by `min_support`. If the threshold is
    proportional to the basket count, this bounds the size of every array at any scale.

    Each branch holds a frequent `prefix`, the basket suffix (`rest`) that may extend it, and the
    number of `baskets` with that prefix and suffix. Items are ordered by ascending support, so the
    most frequent ones come last and have few candidate extensions.
    """
    support = basket_items.groupBy("item").agg(count("*").alias("support"))
    items_by_support = sort_array(collect_list(struct("support", "item")))["item"]
    baskets = (
        lookup(
            basket_items, support.filter(col("support") >= min_support), "item", "inner"
        )
        .groupBy("basket")
        .agg(items_by_support.alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("baskets"))
    )
    levels = []
    with ScratchTables(basket_items.sparkSession) as scratch:
        branches = scratch.write(_extend_prefixes(baskets, col("rest")))
        while True:
            counts = (
                branches.select("prefix", "baskets", explode("rest").alias("item"))
                .groupBy("prefix", "item")
                .agg(F.sum("baskets").alias("baskets"))
            )
            levels.append(scratch.write(counts.filter(col("baskets") >= min_support)))
            if levels[-1].isEmpty():
                break
            extensions = (
                levels[-1].groupBy("prefix").agg(collect_list("item").alias("frequent"))
            )
            extendable = lookup(
                branches, extensions.filter(size("frequent") > 1), "prefix", "inner"
            )
            branches = scratch.write(
                _extend_prefixes(extendable, array_intersect("rest", "frequent"))
            )
        items = sort_array(array_append("prefix", col("item")))
        return checkpoint(
            reduce(DataFrame.union, levels).select(items.alias("items"), "baskets")
        )


def _extend_prefixes(branches: DataFrame, suffix: Column) -> DataFrame:
    """Extend each prefix with each item in `suffix`, keeping the later items as the new suffix."""
    return (
        branches.select("prefix", suffix.alias("rest"), "baskets")
        .select("*", posexplode("rest").alias("place", "item"))
        .filter(col("place") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
