"""Order documents: header, addresses and line items, with invalid orders quarantined."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from shelfwright.functions import json_text
from shelfwright.functions.logic import any_of
from shelfwright.functions.numbers import round_to_cents, whole
from shelfwright.functions.text import coalesce_empty
from shelfwright.operators.joins import lookup
from shelfwright.plans.catalog.products import (
    PRODUCT_FIELDS,
    get_catalog_skus,
    products,
    get_products_for_skus,
)
from shelfwright.plans.orders.terms import (
    BILLING,
    SHIPPING,
    get_first_payments,
    rename_order_key,
    filter_simple_items,
)
from shelfwright.runtime.scratch import (
    ScratchTables,
    checkpoint_to_parquet,
    new_scratch_path,
)
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.shop import Catalog, Shop
from shelfwright.sources.stored import VersionedOutput, StoredTable

REQUIRED_HEADER_FIELDS = (
    "order_number",
    "state",
    "status",
    "shipping",
    "payment_method",
    "order_total",
    "shipping_total",
)
DOCUMENT_COLUMNS = (
    "id",
    "order_number",
    "state",
    "status",
    "shipping",
    "customer",
    "recipient",
    "payment_method",
    "order_total",
    "shipping_total",
    "line_items",
    "created_at",
    "updated_at",
)
_ITEM_COLUMNS = ("item_id", "order_id", "sku", "qty_ordered")


@dataclass(frozen=True)
class OrderTables:
    """Source tables for building order documents."""

    orders: DataFrame
    payments: DataFrame
    addresses: DataFrame
    items: DataFrame
    catalog: Catalog
    stored_lines: DataFrame | None = None

    @classmethod
    def of(cls, shop: Shop) -> Self:
        return cls(shop.orders, shop.payments, shop.addresses, shop.items, shop.catalog)

    @cached_property
    def lines(self) -> DataFrame:
        """Simple items joined to their products, used for both validation and documents."""
        if self.stored_lines is not None:
            return self.stored_lines
        return _enrich_items(self.items, products(self.catalog))

    def lines_of(self, order_ids: DataFrame) -> DataFrame:
        """Return the `lines` for the given orders.

        Unless already materialized, items are filtered before joining the wide product columns.
        """
        if self.stored_lines is not None:
            return lookup(self.stored_lines, order_ids, "order_id", "left_semi")
        return replace(
            self, items=lookup(self.items, order_ids, "order_id", "left_semi")
        ).lines

    def with_lines_in(self, scratch: ScratchTables) -> "OrderTables":
        """Return a copy with `lines` materialized, so the item scan and catalog join run once."""
        return replace(self, stored_lines=scratch.write(self.lines))

    def restricted_to(
        self, order_ids: DataFrame, scratch: ScratchTables
    ) -> "OrderTables":
        """Like `with_lines_in`, but limited to the orders in `order_ids` and their products."""

        def filter_by_order_ids(df: DataFrame, join_key: str) -> DataFrame:
            return lookup(df, order_ids.toDF(join_key), join_key, "left_semi")

        items = filter_simple_items(self.items).select(*_ITEM_COLUMNS, "product_type")
        items = scratch.write(filter_by_order_ids(items, "order_id"))
        ordered_products = get_products_for_skus(
            self.catalog, items.select("sku").distinct(), items.count()
        )
        return OrderTables(
            filter_by_order_ids(self.orders, "entity_id"),
            filter_by_order_ids(self.payments, "parent_id"),
            filter_by_order_ids(self.addresses, "parent_id"),
            items,
            self.catalog,
            scratch.write(_enrich_items(items, ordered_products)),
        )


def _enrich_items(items: DataFrame, catalog_products: DataFrame) -> DataFrame:
    return lookup(
        filter_simple_items(items).select(*_ITEM_COLUMNS), catalog_products, "sku"
    )


def build_headers(
    orders: DataFrame, payments: DataFrame, mark_gaps: bool = False
) -> DataFrame:
    """Build the flat document header for each order that has a payment.

    With `mark_gaps`, `has_gap` flags nulls in required fields. Order columns are checked before
    the join, so they aren't shuffled when the caller needs only the flag.
    """
    order_fields = rename_order_key(orders).select(
        "order_id",
        col("increment_id").alias("order_number"),
        "state",
        "status",
        col("shipping_description").alias("shipping"),
        round_to_cents("base_grand_total").alias("order_total"),
        round_to_cents("base_shipping_amount").alias("shipping_total"),
        "created_at",
        "updated_at",
    )
    has_null = any_of(
        isnull(field)
        for field in REQUIRED_HEADER_FIELDS
        if field in order_fields.columns
    )
    paid_orders = order_fields.withColumn("own_gap", has_null).join(
        get_first_payments(payments), "order_id"
    )
    headers = paid_orders.select(
        col("order_id").alias("id"),
        *[column for column in DOCUMENT_COLUMNS if column in paid_orders.columns],
        (col("own_gap") | isnull("payment_method")).alias("has_gap"),
    )
    return headers if mark_gaps else headers.drop("has_gap")


def build_address_label() -> Column:
    """Build the address struct for documents and labels, replacing nulls with empty strings."""
    return struct(
        coalesce_empty(concat("firstname", lit(" "), "lastname")).alias("name"),
        coalesce_empty("street").alias("street"),
        coalesce_empty("city").alias("city"),
        coalesce_empty("region").alias("state"),
        coalesce_empty("country_id").alias("country"),
        coalesce_empty("postcode").alias("zip"),
    )


def pivot_address_labels(
    addresses: DataFrame, address_types: Sequence[str] = (BILLING, SHIPPING)
) -> DataFrame:
    """Pivot to one row per `order_id`, with the first label of each address type or null."""

    def get_first_label(address_type: str) -> Column:
        matching_id = when(col("address_type") == address_type, col("entity_id"))
        return min_by(build_address_label(), matching_id).alias(address_type)

    filtered_addresses = addresses.filter(col("address_type").isin(*address_types))
    return filtered_addresses.groupBy(col("parent_id").alias("order_id")).agg(
        *map(get_first_label, address_types)
    )


def find_unknown_skus(tables: OrderTables) -> DataFrame:
    """Return the distinct SKUs of simple items that are missing from the catalog."""
    ordered_skus = filter_simple_items(tables.items).select("sku").distinct()
    return ordered_skus.join(
        get_catalog_skus(tables.catalog.entities), "sku", "left_anti"
    )


def validate_headers(
    tables: OrderTables, unknown_skus: DataFrame | None = None
) -> DataFrame:
    """Return order headers with the first rejection `reason`, which is null for valid orders.

    Passing the result of `find_unknown_skus` avoids joining the items to the catalog.
    """
    error_checks = {
        "incomplete": col("sku").isNull() | bool_or(isnull("qty_ordered")),
        "repeated": count("*") > 1,
        "unlisted": count("entity_id") == 0,
    }

    def run_sku_checks(lines: DataFrame, *check_names: str) -> DataFrame:
        check_exprs = [error_checks[name].alias(name) for name in check_names]
        return lines.groupBy(col("order_id").alias("id"), "sku").agg(*check_exprs)

    if unknown_skus is None:
        check_results = run_sku_checks(tables.lines, *error_checks)
    else:
        check_results = run_sku_checks(
            filter_simple_items(tables.items), "incomplete", "repeated"
        )
        check_results = lookup(
            check_results, unknown_skus.withColumn("unlisted", lit(True)), "sku"
        )
    line_errors = (
        check_results.filter(any_of(map(col, error_checks)))
        .groupBy("id")
        .agg(*[bool_or(name).alias(name) for name in error_checks])
    )
    has_null = col("incomplete") | col("has_gap")
    reason = (
        when(has_null, "NULL_REQUIRED_FIELD")
        .when(col("repeated"), "DUPLICATE_SKU")
        .when(col("unlisted"), "MISSING_PRODUCT")
    )
    headers = build_headers(tables.orders, tables.payments, mark_gaps=True)
    checked_headers = headers.join(line_errors, "id", "left").select(
        *headers.columns, reason.alias("reason")
    )
    return checked_headers.drop("has_gap")


def rejects(checked_headers: DataFrame) -> DataFrame:
    """Return the orders that failed validation, with their rejection reason."""
    invalid_headers = checked_headers.filter(col("reason").isNotNull())
    return invalid_headers.select(col("id").alias("order_id"), "order_number", "reason")


def filter_valid_headers(checked_headers: DataFrame) -> DataFrame:
    """Return the headers of orders that passed validation."""
    return checked_headers.filter(col("reason").isNull()).drop("reason")


def line_items(checked_headers: DataFrame, tables: OrderTables) -> DataFrame:
    """Return the simple items of valid orders, enriched with current catalog data."""
    order_ids = filter_valid_headers(checked_headers).select(
        col("id").alias("order_id")
    )
    return tables.lines_of(order_ids).select(
        "item_id",
        "order_id",
        "sku",
        whole("qty_ordered").alias("quantity"),
        *PRODUCT_FIELDS,
    )


def documents(checked_headers: DataFrame, tables: OrderTables) -> DataFrame:
    """Build one nested document per valid order.

    `checked_headers` is read twice, so it should be materialized. Rejected orders are filtered out
    before lines are collected, so no arrays are built for them.
    """
    line = struct("name", "sku", "price", "description", "upc", "quantity").alias(
        "line"
    )
    lines = (
        line_items(checked_headers, tables)
        .groupBy(col("order_id").alias("id"))
        .agg(
            sort_array(collect_list(struct("item_id", line)))["line"].alias(
                "line_items"
            )
        )
    )
    labels = pivot_address_labels(tables.addresses).toDF("id", "customer", "recipient")
    assembled = (
        filter_valid_headers(checked_headers)
        .join(labels, "id", "left")
        .join(lines, "id", "left")
    )
    return assembled.select(*DOCUMENT_COLUMNS)


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat header per paid order, with payment method and totals rounded to cents."""
    shop = Shop(spark, data_dir)
    return build_headers(shop.orders, shop.payments)


def order_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's billing and shipping address as printed on documents and labels."""
    shop = Shop(spark, data_dir)
    order_ids = rename_order_key(shop.orders).select("order_id")
    return (
        pivot_address_labels(shop.addresses)
        .join(order_ids, "order_id", "left_semi")
        .unpivot("order_id", [BILLING, SHIPPING], "address_type", "label")
        .filter(col("label").isNotNull())
        .select("order_id", "address_type", "label.*")
    )


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders that fail document validation, with their rejection reason."""
    return rejects(validate_headers(OrderTables.of(Shop(spark, data_dir))))


def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items to pick for all valid orders, with product details from the catalog."""
    tables = OrderTables.of(Shop(spark, data_dir))
    checked_headers = validate_headers(
        tables, checkpoint_to_parquet(find_unknown_skus(tables))
    )
    return line_items(
        checkpoint_to_parquet(checked_headers.select("id", "reason")), tables
    )


def order_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid orders as nested documents to a table and JSON Lines; quarantine rejects."""
    output_dir = output_dir or new_scratch_path(spark)
    documents_table = StoredTable(spark, f"{output_dir}/documents")
    quarantine = StoredTable(spark, f"{output_dir}/rejected_orders")
    json_lines = VersionedOutput(spark, f"{output_dir}/documents_json")
    with ScratchTables(spark) as scratch:
        tables = OrderTables.of(Shop(spark, data_dir)).with_lines_in(scratch)
        checked_headers = scratch.write(validate_headers(tables))
        stored_documents, _ = run_concurrently(
            spark,
            lambda: documents_table.replace(documents(checked_headers, tables)),
            lambda: quarantine.replace(rejects(checked_headers)),
        )
    json_lines.publish(stored_documents.write.options(**json_text.WRITE_OPTIONS).json)
    return stored_documents
