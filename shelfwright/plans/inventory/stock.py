"""Salable quantity, days of cover and stock allocation per SKU."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from shelfwright.functions.numbers import to_amount, sum_amount, coalesce_zero
from shelfwright.functions.times import DEFAULT_AS_OF, timestamp_ntz_lit
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    with_running_aggregates,
    total,
)
from shelfwright.plans.catalog.attributes import with_default_store_values
from shelfwright.plans.catalog.products import deduplicate_entities_by_sku
from shelfwright.plans.orders.terms import (
    filter_items_with_demand,
    filter_items_by_orders,
    filter_open_orders,
    filter_simple_items,
)
from shelfwright.sources.shop import Shop

STATUS_ENABLED = 1
QUANTITY_TYPE = "decimal(12,4)"


def compute_stock_on_hand(entities: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each catalog `sku` with its `entity_id` and total `on_hand` across all locations."""
    totals = stock.groupBy(col("product_id").alias("entity_id")).agg(
        F.sum("qty").alias("qty")
    )
    with_totals = deduplicate_entities_by_sku(entities).join(
        totals, "entity_id", "left"
    )
    return with_totals.select("sku", "entity_id", to_amount("qty").alias("on_hand"))


def with_salable_quantity(on_hand: DataFrame, reservations: DataFrame) -> DataFrame:
    """Add the net `reserved` quantity (negative while stock is held) and the `salable` quantity."""
    balances = reservations.groupBy("sku").agg(F.sum("quantity").alias("reserved"))
    return (
        on_hand.join(balances, "sku", "left")
        .withColumn("reserved", to_amount("reserved"))
        .withColumn("salable", col("on_hand") + col("reserved"))
    )


def days_of_cover(
    salable: DataFrame, items: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Estimate the days of salable stock left per SKU at the sales rate of the last `days` days."""
    created_at = col("created_at")
    is_recent = (created_at >= timestamp_ntz_lit(as_of - timedelta(days=days))) & (
        created_at < timestamp_ntz_lit(as_of)
    )
    sales = (
        filter_simple_items(items)
        .filter(is_recent)
        .groupBy("sku")
        .agg(sum_amount("qty_ordered").alias("units_sold"))
        .filter(col("units_sold") > 0)
    )
    cover_days = days * greatest("salable", lit(0)).cast("double") / col("units_sold")
    return sales.join(salable, "sku").select(
        "sku", "units_sold", "salable", cover_days.alias("days_of_cover")
    )


def allocate_stock(order_lines: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Allocate each SKU's stock to order lines in FIFO order, allowing a final partial fill."""
    qty_ordered = col("qty_ordered")
    projected = order_lines.select(
        "item_id", "order_id", "sku", "qty_ordered", "created_at"
    )
    fifo_lines = range_partition(projected, ["sku"], ["created_at", "item_id"])
    fifo_lines = with_running_aggregates(
        fifo_lines, ["sku"], wanted_so_far=total(qty_ordered)
    )
    remaining_stock = coalesce_zero("on_hand") - (col("wanted_so_far") - qty_ordered)
    allocated = least(qty_ordered, greatest(remaining_stock, lit(0))).cast(
        QUANTITY_TYPE
    )
    return lookup(fifo_lines, on_hand, "sku").select(
        "item_id",
        "order_id",
        "sku",
        allocated.alias("allocated"),
        (qty_ordered - allocated).cast(QUANTITY_TYPE).alias("backordered"),
    )


def salable_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's salable quantity: on-hand stock net of reservations."""
    shop = Shop(spark, data_dir)
    on_hand = compute_stock_on_hand(shop.product_entities, shop.stock)
    with_status = with_default_store_values(on_hand, shop.catalog, ["status"])
    is_enabled = col("status").eqNullSafe(STATUS_ENABLED)
    return with_salable_quantity(with_status, shop.reservations).select(
        "sku", "on_hand", "reserved", "salable", is_enabled.alias("enabled")
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 28
) -> DataFrame:
    """Report the days of salable stock remaining for each product with recent sales."""
    shop = Shop(spark, data_dir)
    on_hand = compute_stock_on_hand(shop.product_entities, shop.stock)
    return days_of_cover(
        with_salable_quantity(on_hand, shop.reservations), shop.items, as_of, days
    )


def open_order_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to open order lines in FIFO order and report backordered quantities."""
    shop = Shop(spark, data_dir)
    order_lines = filter_items_by_orders(
        filter_open_orders(shop.orders), filter_items_with_demand(shop.items)
    )
    return allocate_stock(
        order_lines, compute_stock_on_hand(shop.product_entities, shop.stock)
    )
