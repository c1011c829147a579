"""Audits that reconcile pick tickets with ordered quantities and shipping addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    transform,
    trim,
    when,
)

from shelfwright.functions.numbers import coalesce_zero, whole
from shelfwright.functions.reuse import pushdown_barrier
from shelfwright.functions.text import get_matching_names, split_outside_quotes
from shelfwright.operators.groups import last_by
from shelfwright.operators.joins import lookup
from shelfwright.operators.spans import Span
from shelfwright.plans.orders.documents import pivot_address_labels
from shelfwright.plans.orders.terms import (
    ADDRESS_FIELDS,
    SHIPPING,
    deduplicate_orders_by_number,
    filter_simple_items,
)
from shelfwright.plans.tickets import records as layout
from shelfwright.plans.tickets.documents import (
    VERSION_SORT_COLUMNS,
    has_header,
    tickets,
)
from shelfwright.plans.tickets.records import (
    accepted,
    parse_address,
    validate_ticket_files,
    get_field,
    records,
)
from shelfwright.runtime.scratch import checkpoint_to_parquet
from shelfwright.sources.shop import Shop


def reparse_shifted_headers(export_files: DataFrame) -> DataFrame:
    """Reparse headers whose fields were shifted by quoted commas, using a quote-aware split."""
    headers = records(accepted(validate_ticket_files(export_files))).filter(
        col("record").startswith(f"{layout.HEADER},")
    )
    quoted_commas = size("fields") - size("meant")
    return (
        headers.withColumn("meant", pushdown_barrier(split_outside_quotes("record")))
        .filter(quoted_commas > 0)
        .select(
            "file_name",
            "record_no",
            get_field(layout.TICKET_NUMBER, "meant").alias("pick_ticket_number"),
            quoted_commas.alias("quoted_commas"),
            get_field(layout.SHIPPING_METHOD).alias("sent_shipping_method"),
            get_field(layout.SHIPPING_METHOD, "meant").alias("shipping_method"),
            parse_address(layout.CUSTOMER, "meant").alias("customer"),
            parse_address(layout.RECIPIENT, "meant").alias("recipient"),
        )
    )


def find_unit_mismatches(
    documents: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Find unit mismatches between the latest tickets and their orders, per order number and SKU.

    Orders are looked up using only the tickets' order numbers, to avoid shuffling the ticket lines.
    """
    lines = transform("line_items", lambda line: line.dropFields("line_number")).alias(
        "lines"
    )
    versions = documents.select(
        "pick_ticket_number", *VERSION_SORT_COLUMNS, "order_number", lines
    )
    latest_tickets = last_by(
        versions, ["pick_ticket_number"], VERSION_SORT_COLUMNS
    ).filter(has_header())
    latest_tickets = checkpoint_to_parquet(
        latest_tickets.select("order_number", "lines")
    )
    ticket_lines = latest_tickets.select("order_number", inline("lines"))
    order_numbers = latest_tickets.select(
        col("order_number").alias("increment_id")
    ).distinct()
    matched_orders = lookup(
        orders.select("increment_id", "entity_id"),
        order_numbers,
        "increment_id",
        "left_semi",
    )
    # Checkpoint between the join and the aggregation so that no task holds both in memory.
    deduplicated_orders = checkpoint_to_parquet(
        deduplicate_orders_by_number(checkpoint_to_parquet(matched_orders))
    )
    # Filter by order id range to avoid shuffling items of orders that predate the ticket feed.
    items_in_range = filter_simple_items(items).filter(
        Span.of(deduplicated_orders, "order_id").holds("order_id")
    )
    order_lines = lookup(items_in_range, deduplicated_orders, "order_id", "inner")
    order_lines = order_lines.dropna(subset=["sku"]).select(
        "order_number", "sku", "qty_ordered"
    )
    finding = (
        when(col("order_id").isNull(), "UNKNOWN_ORDER")
        .when(col("ticket_units") < col("ordered_units"), "SHORT")
        .otherwise("EXCESS")
    )
    mismatches = (
        ticket_lines.unionByName(order_lines, allowMissingColumns=True)
        .groupBy("order_number", "sku")
        .agg(
            coalesce_zero(F.sum(whole("qty_ordered"))).alias("ordered_units"),
            coalesce_zero(F.sum("units")).alias("ticket_units"),
        )
        .filter(col("ticket_units") != col("ordered_units"))
    )
    classified_mismatches = lookup(
        mismatches, deduplicated_orders, "order_number"
    ).withColumn("finding", finding)
    return classified_mismatches.drop("order_id")


def find_address_mismatches(
    documents: DataFrame, orders: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Find tickets whose recipient differs from the order's, ignoring case, quotes and spacing."""

    def normalize_text(text: Column) -> Column:
        return lower(trim(regexp_replace(replace(text, lit('"')), "[ \t\r\n]+", " ")))

    def field_differs(name: str) -> Column:
        ticket_value = col("recipient")[name]
        order_value = col(SHIPPING)[name]
        return (ticket_value != order_value) & (
            normalize_text(ticket_value) != normalize_text(order_value)
        )

    shipping_addresses = deduplicate_orders_by_number(orders).join(
        pivot_address_labels(addresses, [SHIPPING]), "order_id"
    )
    differing_fields = get_matching_names(
        {name: field_differs(name) for name in ADDRESS_FIELDS}
    )
    return (
        lookup(
            documents.filter(has_header()), shipping_addresses, "order_number", "inner"
        )
        .select(
            "file_name",
            "pick_ticket_number",
            "order_id",
            differing_fields.alias("differing_fields"),
        )
        .filter(size("differing_fields") > 0)
    )


def pick_ticket_quoted_comma_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers misparsed due to quoted commas, with corrected addresses and shipping method."""
    return reparse_shifted_headers(Shop(spark, data_dir).export_files)


def pick_ticket_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between ordered quantities and pick ticket quantities."""
    shop = Shop(spark, data_dir)
    return find_unit_mismatches(tickets(shop.export_files), shop.orders, shop.items)


def pick_ticket_address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickets whose recipient address differs from the order's shipping address."""
    shop = Shop(spark, data_dir)
    return find_address_mismatches(
        tickets(shop.export_files), shop.orders, shop.addresses
    )
