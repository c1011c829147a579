"""Audits of the order tables: totals, referential integrity, numbering, prices and edits."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfwright.functions.numbers import to_amount, coalesce_zero
from shelfwright.functions.text import is_full_match
from shelfwright.functions.times import SECOND, whole_units_between
from shelfwright.operators.graphs import find_roots
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    previous_non_null,
    with_running_aggregates,
)
from shelfwright.plans.catalog.products import get_catalog_skus, products
from shelfwright.plans.orders.terms import (
    FULFILLED_STATES,
    buyer,
    rename_order_key,
    filter_simple_items,
)
from shelfwright.sources import schemas
from shelfwright.sources.schemas import TableSchema
from shelfwright.sources.shop import Shop

TOLERANCE = "0.01"
RESUBMISSION_WINDOW = timedelta(minutes=10)
FINGERPRINT_COLUMNS = ("basket_high", "basket_low")


def find_total_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find orders whose total is over a cent off the computed or, once fulfilled, paid total."""

    def differs_from_total(column: str) -> Column:
        return F.abs(col("grand_total") - col(column)) > lit(TOLERANCE).cast(
            "decimal(3,2)"
        )

    line_totals = items.groupBy("order_id").agg(F.sum("base_row_total").alias("lines"))
    payment_totals = payments.groupBy(col("parent_id").alias("order_id")).agg(
        F.sum("base_amount_paid").alias("paid")
    )
    amount_columns = [
        "lines",
        "base_shipping_amount",
        "base_tax_amount",
        "base_discount_amount",
    ]
    is_fulfilled = coalesce(col("state").isin(*FULFILLED_STATES), lit(False))
    return (
        rename_order_key(orders)
        .join(line_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            "state",
            to_amount("base_grand_total").alias("grand_total"),
            to_amount(sum(coalesce_zero(column) for column in amount_columns)).alias(
                "computed_total"
            ),
            to_amount("paid").alias("paid_total"),
        )
        .withColumn("total_mismatch", differs_from_total("computed_total"))
        .withColumn("payment_mismatch", is_fulfilled & differs_from_total("paid_total"))
        .filter(col("total_mismatch") | col("payment_mismatch"))
        .drop("state")
    )


def find_referential_violations(shop: Shop) -> DataFrame:
    """Return one violation per source row and related table in which it has no match."""

    def find_unmatched(
        source: TableSchema,
        source_df: DataFrame,
        join_key: str,
        target: TableSchema,
        target_keys: DataFrame,
    ) -> DataFrame:
        source_keys = source_df.select(
            col(source.key).alias("row_id"), col(join_key).alias("link")
        )
        return lookup(
            source_keys, target_keys.toDF("link"), "link", "left_anti"
        ).select(
            lit(source.name).alias("source_table"),
            "row_id",
            lit(target.name).alias("missing_table"),
        )

    orders = shop.orders
    skus = get_catalog_skus(shop.product_entities)
    violations = [
        find_unmatched(
            schemas.ITEMS,
            filter_simple_items(shop.items),
            "sku",
            schemas.PRODUCT_ENTITIES,
            skus,
        ),
        find_unmatched(
            schemas.RESERVATIONS,
            shop.reservations,
            "sku",
            schemas.PRODUCT_ENTITIES,
            skus,
        ),
    ]
    for child, child_df, foreign_key in (
        (schemas.PAYMENTS, shop.payments, "parent_id"),
        (schemas.ADDRESSES, shop.addresses, "parent_id"),
        (schemas.ITEMS, shop.items, "order_id"),
    ):
        referenced_order_ids = child_df.select(foreign_key).distinct()
        violations.append(
            find_unmatched(
                child, child_df, foreign_key, schemas.ORDERS, orders.select("entity_id")
            )
        )
        violations.append(
            find_unmatched(
                schemas.ORDERS, orders, "entity_id", child, referenced_order_ids
            )
        )
    return reduce(DataFrame.union, violations)


def compute_price_drift(items: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Compare prices charged on top-level items with the current catalog price, per SKU."""
    price = col("base_price")
    catalog_price = col("catalog_price")
    top_level_items = items.filter(col("parent_item_id").isNull())
    totals_by_price = (
        top_level_items.dropna(subset=["base_price", "qty_ordered"])
        .groupBy("sku", "base_price")
        .agg(
            count("*").alias("items"),
            F.sum("qty_ordered").alias("units"),
            F.sum(price * col("qty_ordered")).alias("charged"),
        )
    )
    # At precision 38, Spark would reduce the scale of the subtraction to make room for a carry.
    decimal_type = "decimal(37,8)"
    overstated = (catalog_price * col("units")).cast(decimal_type) - col(
        "charged"
    ).cast(decimal_type)
    catalog_prices = catalog_products.select("sku", col("price").alias("catalog_price"))
    return (
        lookup(totals_by_price, catalog_prices, "sku", "inner")
        .groupBy("sku", "catalog_price")
        .agg(
            F.sum("items").alias("item_count"),
            coalesce_zero(F.sum(when(price != catalog_price, col("items")))).alias(
                "differing_items"
            ),
            F.min(price).alias("lowest_price"),
            F.max(price).alias("highest_price"),
            F.round(F.sum(overstated), 2)
            .cast("decimal(38,2)")
            .alias("overstated_amount"),
        )
    )


def find_sequence_anomalies(orders: DataFrame) -> DataFrame:
    """Find gaps and duplicates in the sequence of purely numeric order numbers."""
    number = col("number")
    previous = col("previous")
    occurrences = col("uses")

    def build_finding(
        first: Column, last: Column, finding_type: str, order_count: Column
    ) -> Column:
        return struct(
            first.alias("first_number"),
            last.alias("last_number"),
            lit(finding_type).alias("finding"),
            order_count.cast("long").alias("order_count"),
        )

    number_counts = (
        orders.filter(is_full_match(col("increment_id"), "[0-9]{1,18}"))
        .groupBy(col("increment_id").cast("long").alias("number"))
        .agg(count("*").alias("uses"))
    )
    gap = when(
        number - previous > 1, build_finding(previous + 1, number - 1, "gap", lit(0))
    )
    duplicate = when(
        occurrences > 1, build_finding(number, number, "repeat", occurrences)
    )
    return (
        with_running_aggregates(
            range_partition(number_counts, [], ["number"]),
            [],
            previous=previous_non_null(number),
        )
        .select(inline(array(gap, duplicate)))
        .filter(col("finding").isNotNull())
    )


def compute_basket_fingerprints(items: DataFrame) -> DataFrame:
    """Compute `FINGERPRINT_COLUMNS` per `order_id` from its set of SKUs and quantities.

    Each column XORs a differently seeded hash of the lines, which avoids sorting or collecting
    them. At 128 bits, the risk of a collision between one buyer's baskets is negligible.
    """
    lines = (
        filter_simple_items(items)
        .dropna(subset=["sku", "qty_ordered"])
        .groupBy("order_id", "sku")
        .agg(F.sum("qty_ordered").alias("units"))
    )
    return lines.groupBy("order_id").agg(
        *[
            bit_xor(xxhash64(lit(column), "sku", "units")).alias(column)
            for column in FINGERPRINT_COLUMNS
        ]
    )


def find_duplicate_submissions(
    orders: DataFrame, items: DataFrame, within: timedelta
) -> DataFrame:
    """Find orders that repeat a prior buyer and basket within the time window, excluding edits."""
    fingerprinted_orders = (
        rename_order_key(orders)
        .filter(col("relation_parent_id").isNull())
        .select("order_id", buyer(), "created_at")
        .dropna(subset=["buyer"])
        .join(compute_basket_fingerprints(items), "order_id")
    )
    partition_keys = [*FINGERPRINT_COLUMNS, "buyer"]
    sort_keys = ["created_at", "order_id"]
    previous_created_at = col("previous.created_at")
    created_at = col("created_at")
    return (
        with_running_aggregates(
            range_partition(fingerprinted_orders, partition_keys, sort_keys),
            partition_keys,
            previous=previous_non_null(struct(*sort_keys)),
        )
        .filter(created_at <= previous_created_at + lit(within))
        .select(
            "order_id",
            col("previous.order_id").alias("previous_order_id"),
            whole_units_between(previous_created_at, created_at, SECOND).alias(
                "seconds_apart"
            ),
        )
    )


def resolve_edit_chains(orders: DataFrame) -> DataFrame:
    """Resolve each edited order to the original order at the root of its edit chain."""
    edges = orders.filter(col("relation_parent_id").isNotNull()).select(
        col("entity_id").alias("node"), col("relation_parent_id").alias("parent")
    )
    existing_ids = orders.select(col("entity_id").alias("parent"))
    orphans = lookup(edges, existing_ids, "parent", "left_anti")
    roots = find_roots(lookup(edges, existing_ids, "parent", "left_semi")).union(
        orphans.select("node", col("node").alias("end"), lit(0))
    )
    chain_state = when(col("relation_parent_id").isNull(), "complete").otherwise(
        "broken"
    )
    originals = orders.select(
        col("entity_id").alias("end"), "increment_id", chain_state.alias("state")
    )
    return lookup(roots, originals, "end").select(
        col("node").alias("order_id"),
        col("end").alias("original_order_id"),
        col("increment_id").alias("original_order_number"),
        col("steps").cast("int").alias("edits"),
        coalesce("state", lit("cycle")).alias("chain_state"),
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose total doesn't reconcile with their line items or payments."""
    shop = Shop(spark, data_dir)
    return find_total_mismatches(shop.orders, shop.items, shop.payments)


def shop_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations in the order and stock tables."""
    return find_referential_violations(Shop(spark, data_dir))


def order_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the catalog prices shown on documents and the prices charged."""
    shop = Shop(spark, data_dir)
    return compute_price_drift(shop.items, products(shop.catalog))


def order_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report public order numbers that were skipped or assigned more than once."""
    return find_sequence_anomalies(Shop(spark, data_dir).orders)


def order_double_submissions(
    spark: SparkSession, data_dir: str, within: timedelta = RESUBMISSION_WINDOW
) -> DataFrame:
    """Report duplicate orders submitted in quick succession, so they aren't shipped twice."""
    shop = Shop(spark, data_dir)
    return find_duplicate_submissions(shop.orders, shop.items, within)


def order_edit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each edited order back to its original order."""
    return resolve_edit_chains(Shop(spark, data_dir).orders)
