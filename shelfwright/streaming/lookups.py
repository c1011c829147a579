"""Streaming jobs for API lookups: caller sessionization and a read-through cache."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwright.operators.joins import lookup
from shelfwright.operators.leases import assign_leases
from shelfwright.operators.spans import Span
from shelfwright.plans.cache.entries import CACHE_TTL
from shelfwright.plans.cache.lookup import CACHE, DATABASE, MISSING
from shelfwright.plans.calls import ORDER_ROUTE, PRODUCT_ROUTE, get_product_calls
from shelfwright.plans.catalog.products import products
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.sources.schemas import API_CALLS
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.memory import DeduplicationStore, SessionTable
from shelfwright.streaming.runner import TriggerConfig, consume_stream

SESSION_GAP = timedelta(minutes=30)


def read_through(
    requests: DataFrame, catalog: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Resolve requests through an initially empty cache that is populated immediately on a miss.

    `catalog` has the `sku`, `name` and `price` of each product. A cache hit doesn't extend the TTL.
    """
    leased = assign_leases(requests, "sku", "called_at", "call_id", lifetime)
    in_catalog = col("price").isNotNull()
    source = (
        when(~in_catalog, MISSING).when(col("opens_lease"), DATABASE).otherwise(CACHE)
    )
    return lookup(leased, catalog, "sku").select(
        "call_id",
        "sku",
        source.alias("source"),
        "name",
        "price",
        when(in_catalog, col("lease_end")).alias("expires_at"),
        "called_at",
    )


def find_requests_to_reprocess(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the previously resolved requests that must be reprocessed with the new ones.

    A late-arriving miss shifts every later expiry. For each SKU, this therefore selects requests at
    or after its earliest new request, plus the miss that created the entry cached at that time.
    """
    start_times = requests.groupBy("sku").agg(F.min("called_at").alias("since"))
    unexpired = responses.filter(
        col("expires_at") > Span.of(requests, "called_at").first
    )
    is_later = col("called_at") >= col("since")
    is_active_entry = (col("source") == DATABASE) & (col("expires_at") > col("since"))
    return lookup(unexpired, start_times, "sku", "inner").filter(
        is_later | is_active_entry
    )


def product_read_through_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lifetime: timedelta = CACHE_TTL,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Resolve the stream of product requests using a read-through cache.

    The response table also serves as the cache: each response from the database acts as a cache
    entry until it expires.
    """
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    dedup = DeduplicationStore(
        spark, f"{output_dir}/product_requests", ["call_id"], "called_at"
    )
    responses = StoredTable(
        spark,
        f"{output_dir}/read_through_answers",
        key=["call_id"],
        sorted_by="expires_at",
    )
    with ScratchTables(spark) as scratch:
        catalog = scratch.write(products(shop.catalog).select("sku", "name", "price"))

        def process_batch(calls: DataFrame, batch: str) -> None:
            requests = dedup.admit(calls, batch)
            existing = responses.read_existing(before=batch)
            if existing is not None:
                to_reprocess = find_requests_to_reprocess(existing, requests)
                requests = requests.union(to_reprocess.select(requests.columns))
            responses.upsert(read_through(requests, catalog, lifetime), batch)

        calls = get_product_calls(shop.stream(API_CALLS, pace.files_per_batch))
        consume_stream(calls, process_batch, output_dir, "read_through", pace)
    return responses.read().drop("called_at")


def lookup_session_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap: timedelta = SESSION_GAP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group the stream of order and product requests into sessions per caller."""
    output_dir = output_dir or new_scratch_path(spark)
    dedup = DeduplicationStore(spark, f"{output_dir}/lookups", ["call_id"], "called_at")
    sessions = SessionTable(
        spark,
        f"{output_dir}/lookup_sessions",
        "caller",
        "first_call_at",
        "last_call_at",
        gap,
    )

    def process_batch(calls: DataFrame, batch: str) -> None:
        events = dedup.admit(calls, batch).select(
            "caller",
            col("called_at").alias("first_call_at"),
            col("called_at").alias("last_call_at"),
            (col("route") == ORDER_ROUTE).cast("long").alias("order_lookups"),
            (col("route") == PRODUCT_ROUTE).cast("long").alias("product_lookups"),
        )
        sessions.add(events, batch)

    calls = (
        Shop(spark, data_dir)
        .stream(API_CALLS, pace.files_per_batch)
        .filter(
            col("route").isin(ORDER_ROUTE, PRODUCT_ROUTE) & col("caller").isNotNull()
        )
        .select("call_id", "called_at", "route", "caller")
    )
    consume_stream(calls, process_batch, output_dir, "lookup_session", pace)
    return sessions.read()
