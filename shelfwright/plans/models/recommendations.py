"""Product recommendations based on association rules between co-purchased SKUs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from shelfwright.functions.times import DEFAULT_TRAINING_END, timestamp_ntz_lit
from shelfwright.operators.cooccurrence import count_cooccurrences
from shelfwright.operators.groups import top_n_per_group
from shelfwright.operators.joins import lookup, many_to_many_join
from shelfwright.operators.ordered import (
    range_partition,
    row_number,
    with_running_aggregates,
)
from shelfwright.plans.orders.terms import rename_order_key
from shelfwright.plans.sales.baskets import get_basket_items
from shelfwright.runtime.scratch import checkpoint, checkpoint_to_parquet
from shelfwright.sources.shop import Shop

# Minimum support (in baskets) and confidence (share of the antecedent's baskets) for a rule.
MIN_RULE_BASKETS, MIN_CONFIDENCE = 2, 0.05
# Pseudo-count added to the confidence denominator, so that two out of two doesn't score 100%.
SHRINKAGE = 10


def mine_association_rules(
    basket_items: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Return rules as antecedent (`bought`), consequent (`sku`) and smoothed confidence `score`."""
    both_directions = array(
        struct(col("item_a").alias("bought"), col("item_b").alias("sku")),
        struct(col("item_b").alias("bought"), col("item_a").alias("sku")),
    )
    pairs = count_cooccurrences(basket_items, min_baskets).select(
        inline(both_directions), "baskets"
    )
    support = basket_items.groupBy(col("item").alias("bought")).count()
    confidence = col("baskets") / (col("count") + SHRINKAGE)
    return (
        lookup(pairs, support, "bought", "inner")
        .select("bought", "sku", confidence.alias("score"))
        .filter(col("score") >= min_confidence)
    )


def rank_skus_by_popularity(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank purchased SKUs by buyer count (`place`), with their share of customers as `score`."""
    buyer_share = col("count") / customers.agg(F.count("*")).scalar()
    buyer_counts = range_partition(
        purchases.groupBy("sku").count(), [], [desc("count"), "sku"]
    )
    return with_running_aggregates(buyer_counts, [], place=row_number()).select(
        "sku", "place", buyer_share.alias("score")
    )


def get_popular_candidates(
    purchases: DataFrame, customers: DataFrame, ranked_skus: DataFrame, count: int
) -> DataFrame:
    """Return popularity-scored candidates covering each customer's top `count` unpurchased SKUs.

    Those SKUs are within `count` ranks below the top or below a SKU the customer has bought, and
    rank no lower than `count` plus the customer's purchase count. Candidates can therefore be
    generated from the purchases, avoiding a cross join of customers with the ranking.
    """
    rank = col("place")
    max_rank = col("purchases") + count
    ranked_purchases = lookup(
        lookup(purchases, ranked_skus, "sku"), customers, "customer_id"
    )
    candidate_ranks = (
        ranked_purchases.select("customer_id", "purchases", "place")
        .union(customers.withColumn("place", lit(0)))
        .filter(rank < max_rank)
        .select(
            "customer_id", explode(sequence(rank + 1, least(rank + count, max_rank)))
        )
        .toDF("customer_id", "place")
        .distinct()
    )
    return lookup(candidate_ranks, ranked_skus, "place", "inner").drop("place")


def recommend(
    orders: DataFrame,
    items: DataFrame,
    count: int,
    min_baskets: int = MIN_RULE_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each customer's top `count` unpurchased SKUs by rule confidence plus popularity."""
    basket_items = get_basket_items(orders, items)
    basket_customers = rename_order_key(orders).select(
        col("order_id").alias("basket"), "customer_id"
    )
    purchases = checkpoint(
        lookup(basket_items, basket_customers.dropna(), "basket", "inner")
        .select("customer_id", col("item").alias("sku"))
        .distinct()
    )
    customers = checkpoint(
        purchases.groupBy("customer_id").agg(F.count("*").alias("purchases"))
    )
    ranked_skus = checkpoint_to_parquet(rank_skus_by_popularity(purchases, customers))
    # Guest baskets contribute to rules, but only SKUs a registered customer bought are recommended.
    rules = mine_association_rules(basket_items, min_baskets, min_confidence)
    eligible_rules = checkpoint_to_parquet(
        lookup(rules, ranked_skus, "sku", "left_semi")
    )
    rule_candidates = many_to_many_join(
        purchases.toDF("customer_id", "bought"), eligible_rules, "bought"
    )
    # Decimal sums are order-independent, so ties stay exact and are broken by SKU.
    scores = (
        get_popular_candidates(purchases, customers, ranked_skus, count)
        .unionByName(rule_candidates.drop("bought"))
        .groupBy("customer_id", "sku")
        .agg(F.sum(col("score").cast("decimal(18,15)")).alias("score"))
        .join(purchases, ["customer_id", "sku"], "left_anti")
    )
    top_skus = top_n_per_group(
        scores, ["customer_id"], [desc("score"), "sku"], count, "list_position"
    )
    return top_skus.select("customer_id", "list_position", "sku")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = DEFAULT_TRAINING_END,
    count: int = 10,
    min_baskets: int = MIN_RULE_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend SKUs that each registered customer has not bought yet.

    Rules must meet `min_baskets` and `min_confidence`; set them to 1 and 0 to keep all rules.
    """
    shop = Shop(spark, data_dir)
    training = shop.orders.filter(col("created_at") < timestamp_ntz_lit(training_end))
    return recommend(training, shop.items, count, min_baskets, min_confidence)
