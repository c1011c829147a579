"""Reconciliation of the reservation ledger against stock and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfwright.functions.numbers import to_amount, sum_amount
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    with_running_aggregates,
    total,
)
from shelfwright.plans.inventory.ledger import with_metadata
from shelfwright.plans.inventory.stock import compute_stock_on_hand
from shelfwright.plans.orders.terms import filter_items_with_demand, filter_open_orders
from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.sources.shop import Shop


def find_oversold_periods(reservations: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Find periods in which a SKU's reserved quantity exceeded its current on-hand stock.

    This is a gaps-and-islands query. A period ends at the next entry covered by stock. Its entries,
    including that closing one, share the same count of preceding covered entries, which serves as
    the grouping key.
    """
    sort_cols = ["created_at", "reservation_id"]
    shortfall = -(to_amount("on_hand") + to_amount("balance"))
    is_oversold = shortfall > 0
    covered_flag = (~is_oversold).cast("long")
    entries = lookup(
        reservations.drop("metadata"), on_hand.select("sku", "on_hand"), "sku"
    )
    entries = with_running_aggregates(
        range_partition(entries, ["sku"], sort_cols),
        ["sku"],
        balance=total(col("quantity")),
    )
    first_entry = F.min(struct(*sort_cols))
    return (
        with_running_aggregates(entries, ["sku"], covered_so_far=total(covered_flag))
        .groupBy("sku", (col("covered_so_far") - covered_flag).alias("run"))
        .agg(
            first_entry["reservation_id"].alias("first_reservation_id"),
            first_entry["created_at"].alias("oversold_from"),
            F.max(when(~is_oversold, col("created_at"))).alias("oversold_until"),
            F.max(shortfall).alias("worst_shortfall"),
        )
        .filter(col("worst_shortfall") > 0)
        .drop("run")
    )


def find_reservation_mismatches(
    orders: DataFrame, items: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Return each open order number and SKU whose `ordered` and `held` quantities differ."""
    order_keys = (
        filter_open_orders(orders)
        .select(
            col("entity_id").alias("order_id"),
            col("increment_id").alias("order_number"),
        )
        .dropna()
    )
    order_lines = lookup(
        filter_items_with_demand(items), order_keys, "order_id", "inner"
    )
    open_order_numbers = order_keys.select("order_number").distinct()
    entries = lookup(
        with_metadata(reservations), open_order_numbers, "order_number", "left_semi"
    )
    mismatch_type = when(col("held") < col("ordered"), "UNDER_HELD").otherwise(
        "OVER_HELD"
    )
    return (
        order_lines.unionByName(entries, allowMissingColumns=True)
        .groupBy("order_number", "sku")
        .agg(
            sum_amount("qty_ordered").alias("ordered"),
            (-sum_amount("quantity")).alias("held"),
        )
        .filter(col("held") != col("ordered"))
        .withColumn("finding", mismatch_type)
    )


def sku_oversold_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's oversold periods and peak shortfalls, relative to its current stock."""
    shop = Shop(spark, data_dir)
    return find_oversold_periods(
        shop.reservations, compute_stock_on_hand(shop.product_entities, shop.stock)
    )


def open_order_hold_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report under- or over-reserved open orders, which distort the salable quantity."""
    shop = Shop(spark, data_dir)
    return find_reservation_mismatches(
        shop.orders, shop.items, repartition_small_scan(shop.reservations)
    )
