"""The sales fact table: revenue, cost and margin per sales line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnotnull, isnull, to_date, when

from shelfwright.functions.logic import any_of
from shelfwright.functions.numbers import AMOUNT_TYPE, round_to_cents, coalesce_zero
from shelfwright.operators.joins import lookup
from shelfwright.operators.shares import share_out
from shelfwright.plans.catalog.attributes import with_default_store_values
from shelfwright.plans.catalog.products import deduplicate_entities_by_sku
from shelfwright.plans.orders.terms import rename_order_key, exclude_canceled_orders
from shelfwright.runtime.scratch import batch_scratch, new_scratch_path
from shelfwright.sources.shop import Catalog, Shop
from shelfwright.sources.stored import StoredTable

# Maps each line-level allocation column to the order-level amount it is allocated from.
ALLOCATION_COLUMNS = {
    "discount": "base_discount_amount",
    "shipping": "base_shipping_amount",
    "tax": "base_tax_amount",
}


def select_order_amounts(orders: DataFrame) -> DataFrame:
    """Select the `order_id`, `order_date` and amounts to allocate for each non-canceled order."""
    return rename_order_key(exclude_canceled_orders(orders)).select(
        "order_id",
        to_date("created_at").alias("order_date"),
        *[
            coalesce_zero(source_column).alias(name)
            for name, source_column in ALLOCATION_COLUMNS.items()
        ],
    )


def with_item_costs(items: DataFrame, catalog: Catalog) -> DataFrame:
    """Enrich items with the product `category` and unrounded `own_cost` (quantity * unit cost)."""
    entities = deduplicate_entities_by_sku(catalog.entities)
    products = with_default_store_values(
        entities, catalog, ["category", "cost"], as_declared=True
    )
    return lookup(items, products, "sku").select(
        "item_id",
        "order_id",
        "parent_item_id",
        "sku",
        col("category").cast("string"),
        coalesce_zero("base_row_total").alias("revenue"),
        (col("qty_ordered") * col("cost").try_cast("decimal(20,6)")).alias("own_cost"),
    )


def build_sales_lines(item_costs: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return the top-level items with their order's amounts and their `cost`.

    A parent line's cost is the sum of its children's costs, or null if any of those is null.
    """
    child_costs = item_costs.groupBy(col("parent_item_id").alias("item_id")).agg(
        count("*").alias("parts"),
        when(every(isnotnull("own_cost")), F.sum("own_cost")).alias("parts_cost"),
    )
    cost = when(isnull("parts"), col("own_cost")).otherwise(col("parts_cost"))
    lines = lookup(
        item_costs.filter(isnull("parent_item_id")), amounts, "order_id", "inner"
    )
    return lookup(lines, child_costs, "item_id").select(
        "item_id",
        "order_id",
        "order_date",
        "sku",
        "category",
        "revenue",
        *ALLOCATION_COLUMNS,
        F.round(cost, 2).cast("decimal(30,2)").alias("cost"),
    )


def margin_facts(lines: DataFrame) -> DataFrame:
    """Allocate order amounts to lines in proportion to revenue, and compute each line's `margin`.

    Expects the materialized output of `build_sales_lines`.
    """
    margin = col("revenue") + col("discount") - col("cost")
    allocated_lines = share_out(
        lines, "order_id", "item_id", "revenue", list(ALLOCATION_COLUMNS)
    )
    return allocated_lines.withColumn("margin", margin.cast(AMOUNT_TYPE))


def check_shares(amounts: DataFrame, facts: DataFrame) -> None:
    """Raise `ValueError` unless every order's allocations sum to its rounded amounts."""
    allocated_totals = facts.groupBy("order_id").agg(
        *[F.sum(name).alias(f"all_{name}") for name in ALLOCATION_COLUMNS]
    )
    has_mismatch = any_of(
        ~round_to_cents(name).eqNullSafe(col(f"all_{name}"))
        for name in ALLOCATION_COLUMNS
    )
    if (
        unbalanced := allocated_totals.join(amounts, "order_id", "left")
        .filter(has_mismatch)
        .first()
    ):
        raise ValueError(f"the shares of an order don't add up: {unbalanced.asDict()}")


def sales_margin_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sales line with its cost, margin and allocated discount, shipping and tax.

    The previous table is replaced only after the new allocations reconcile with the order amounts.
    """
    table = StoredTable(spark, f"{output_dir or new_scratch_path(spark)}/margin_facts")
    shop = Shop(spark, data_dir)
    amounts = select_order_amounts(shop.orders)
    with batch_scratch(spark) as scratch:
        item_costs = scratch.write(with_item_costs(shop.items, shop.catalog))
        lines = scratch.write(build_sales_lines(item_costs, amounts))
        return table.replace(margin_facts(lines), check=partial(check_shares, amounts))
