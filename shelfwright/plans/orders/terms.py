"""Shared business definitions for order states, items, buyers, payments and addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, min_by, trim

from shelfwright.functions.text import null_if_empty
from shelfwright.operators.groups import first_by
from shelfwright.operators.joins import lookup

CANCELED, PROCESSING = "canceled", "processing"
OPEN_STATES = ("new", PROCESSING, "holded")
FULFILLED_STATES = ("complete", "closed")
FINISHED_STATES = (*FULFILLED_STATES, CANCELED)

BILLING, SHIPPING = "billing", "shipping"
ADDRESS_FIELDS = ("name", "street", "city", "state", "country", "zip")


def filter_simple_items(items: DataFrame) -> DataFrame:
    """Return the pickable line items, excluding parent lines that only carry a price."""
    return items.filter(col("product_type") == "simple")


def filter_items_with_demand(items: DataFrame) -> DataFrame:
    """Return the simple items with a non-null SKU and a positive ordered quantity."""
    return filter_simple_items(items).filter(
        col("sku").isNotNull() & (col("qty_ordered") > 0)
    )


def exclude_canceled_orders(orders: DataFrame) -> DataFrame:
    """Filter out canceled orders, keeping orders with a null state."""
    return orders.filter(~col("state").eqNullSafe(CANCELED))


def filter_open_orders(orders: DataFrame) -> DataFrame:
    """Return the orders awaiting shipment."""
    return orders.filter(col("state").isin(*OPEN_STATES))


def rename_order_key(orders: DataFrame) -> DataFrame:
    """Rename `entity_id` to `order_id`, the join key used by line items."""
    return orders.withColumnRenamed("entity_id", "order_id")


def filter_items_by_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items that belong to the given orders."""
    return lookup(
        items, rename_order_key(orders).select("order_id"), "order_id", "left_semi"
    )


def buyer() -> Column:
    """Return the buyer key, guests included: the trimmed, lowercased email, or null if empty."""
    return null_if_empty(lower(trim("customer_email"))).alias("buyer")


def get_first_payments(payments: DataFrame) -> DataFrame:
    """Return each paid `order_id` with the `payment_method` of its first payment."""
    projected = payments.select("parent_id", "entity_id", "method")
    first_payments = first_by(projected, ["parent_id"], ["entity_id"])
    return first_payments.select("parent_id", "method").toDF(
        "order_id", "payment_method"
    )


def get_first_addresses(
    addresses: DataFrame, address_type: str, columns: Sequence[str]
) -> DataFrame:
    """Return each `order_id` with `columns` from its first address of the given type."""
    matching_addresses = addresses.filter(col("address_type") == address_type)
    projected = matching_addresses.select(
        col("parent_id").alias("order_id"), "entity_id", *columns
    )
    return first_by(projected, ["order_id"], ["entity_id"]).drop("entity_id")


def deduplicate_orders_by_number(
    orders: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `order_number`, with its lowest `order_id` and that order's `columns`."""
    numbered_orders = orders.filter(col("increment_id").isNotNull())
    return numbered_orders.groupBy(col("increment_id").alias("order_number")).agg(
        F.min("entity_id").alias("order_id"),
        *[min_by(column, "entity_id").alias(column) for column in columns],
    )
