"""Order lookups by public order number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from shelfwright.operators.joins import lookup
from shelfwright.plans.calls import get_order_requests
from shelfwright.plans.orders.documents import (
    DOCUMENT_COLUMNS,
    OrderTables,
    validate_headers,
    documents,
    rejects,
)
from shelfwright.plans.orders.terms import deduplicate_orders_by_number
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable


def resolve_order_requests(
    requests: DataFrame, tables: OrderTables, scratch: ScratchTables
) -> DataFrame:
    """Look up each request by `order_number` and add `outcome`, `reason` and `document`.

    The outcome is `found`, `unreadable` (with the reason) or `not_found`, which also covers an
    order without a payment. If paid orders share a number, the one with the lowest id is used.
    Documents are built only for the requested orders, once per order.
    """
    paid_ids = tables.payments.select(col("parent_id").alias("entity_id")).distinct()
    order_numbers = requests.select(
        col("order_number").alias("increment_id")
    ).distinct()
    requested_orders = lookup(tables.orders, order_numbers, "increment_id", "left_semi")
    deduplicated_orders = deduplicate_orders_by_number(
        requested_orders.join(paid_ids, "entity_id", "left_semi")
    )
    tables = tables.restricted_to(
        scratch.write(deduplicated_orders.select("order_id")), scratch
    )
    validated_headers = scratch.write(validate_headers(tables))
    order_documents = documents(validated_headers, tables).select(
        "order_number", struct(*DOCUMENT_COLUMNS).alias("document")
    )
    resolved_orders = order_documents.unionByName(
        rejects(validated_headers).drop("order_id"), allowMissingColumns=True
    )
    outcome = (
        when(col("document").isNotNull(), "found")
        .when(col("reason").isNotNull(), "unreadable")
        .otherwise("not_found")
    )
    return lookup(requests, resolved_orders, "order_number").select(
        *requests.columns, outcome.alias("outcome"), "reason", "document"
    )


def order_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each logged order request to its document or the reason it is unavailable."""
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    with ScratchTables(spark) as scratch:
        requests = get_order_requests(shop.api_calls)
        responses = resolve_order_requests(requests, OrderTables.of(shop), scratch)
        return StoredTable(spark, f"{output_dir}/order_answers").replace(responses)
