"""Buyer analytics: cohort retention, identity resolution and distinct buyers per SKU."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    hll_sketch_estimate,
    length,
    lit,
    months_between,
    regexp_replace,
)

from shelfwright.functions.numbers import sum_amount
from shelfwright.functions.sketches import distinct_sketch, estimate_distinct_count
from shelfwright.functions.times import month_start
from shelfwright.operators.graphs import cluster_by_shared_values
from shelfwright.operators.joins import lookup
from shelfwright.plans.orders.terms import (
    BILLING,
    buyer,
    filter_items_by_orders,
    rename_order_key,
    filter_simple_items,
    exclude_canceled_orders,
)
from shelfwright.runtime.scratch import checkpoint, new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

MIN_PHONE_DIGITS = 7


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute buyers, revenue and retention by first-purchase month and months elapsed.

    Both windows run after a monthly aggregation, so each partition has at most one row per month.
    """
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        exclude_canceled_orders(orders)
        .groupBy(buyer(), month_start("created_at").alias("month"))
        .agg(F.sum("base_grand_total").alias("spent"))
        .dropna(subset=["buyer"])
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer")))
        .groupBy("cohort_month", months_later)
        .agg(count("*").alias("buyers"), sum_amount("spent").alias("revenue"))
        .withColumn("retention", col("buyers") / cohort_size)
    )


def extract_identifiers(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return rows of `order_id` and a type-prefixed `identifier`: account, email or billing phone."""
    customer_identifiers = array(
        concat(lit("account "), "customer_id"), concat(lit("e-mail "), buyer())
    )
    phone_digits = regexp_replace("telephone", "[^0-9]+", "")
    phones = (
        addresses.filter(col("address_type") == BILLING)
        .filter(
            (length(phone_digits) >= MIN_PHONE_DIGITS) & col("telephone").rlike("[1-9]")
        )
        .select(col("parent_id").alias("order_id"), concat(lit("phone "), phone_digits))
    )
    return (
        rename_order_key(orders)
        .select("order_id", explode(customer_identifiers).alias("identifier"))
        .dropna()
        .union(filter_items_by_orders(orders, phones))
    )


def build_identity_clusters(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign each order to a connected component of orders linked by shared identifiers."""
    components = cluster_by_shared_values(
        extract_identifiers(orders, addresses).toDF("node", "value")
    )
    clustered_orders = checkpoint(
        rename_order_key(orders)
        .join(components.toDF("order_id", "cluster_id"), "order_id", "left")
        .select("order_id", coalesce("cluster_id", "order_id").alias("cluster_id"))
    )
    cluster_sizes = clustered_orders.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return lookup(clustered_orders, cluster_sizes, "cluster_id")


def monthly_buyer_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute `item_count` and a mergeable `sketch` of distinct buyers per `sku` and `month`."""
    order_buyers = rename_order_key(orders).select(
        "order_id", buyer(), month_start("created_at").alias("month")
    )
    return (
        lookup(
            filter_simple_items(items).dropna(subset=["sku"]),
            order_buyers.dropna(),
            "order_id",
            "inner",
        )
        .groupBy("sku", "month")
        .agg(count("*").alias("item_count"), distinct_sketch("buyer").alias("sketch"))
    )


def estimate_distinct_buyers(
    sketches: DataFrame, start_month: date = date.min, end_month: date = date.max
) -> DataFrame:
    """Return each SKU's item count and approximate distinct buyers over an inclusive month range."""
    return (
        sketches.filter(
            col("month").between(lit(str(start_month)), lit(str(end_month)))
        )
        .groupBy("sku")
        .agg(
            F.sum("item_count").alias("item_count"),
            estimate_distinct_count("sketch").alias("buyers"),
        )
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue over time for each monthly cohort of new buyers."""
    return compute_cohort_retention(Shop(spark, data_dir).orders)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster guest and account orders by buyer or household, using shared emails and phones."""
    shop = Shop(spark, data_dir)
    return build_identity_clusters(shop.orders, shop.addresses)


def distinct_buyers_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct buyers of each SKU, per month and overall.

    The monthly sketches are stored, so `estimate_distinct_buyers` can query any month range later.
    """
    shop = Shop(spark, data_dir)
    table = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark)}/monthly_buyer_sketches"
    )
    sketches = table.replace(monthly_buyer_sketches(shop.orders, shop.items))
    monthly_estimates = sketches.select(
        "sku",
        col("month").cast("string").substr(1, len("yyyy-MM")).alias("period"),
        "item_count",
        hll_sketch_estimate("sketch").alias("buyers"),
    )
    return monthly_estimates.unionByName(
        estimate_distinct_buyers(sketches).withColumn("period", lit("all"))
    )
