"""Streaming jobs that consume the product queue to update the cache and track cached periods."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfwright.functions.times import DEFAULT_AS_OF, timestamp_ntz_lit
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.plans.cache.entries import (
    CACHE_TTL,
    CacheTable,
    decode_cached_products,
)
from shelfwright.plans.cache.messages import (
    DELIVERY_KEY,
    cache_writes,
    decode,
    filter_invalid_deliveries,
    build_product_message,
    filter_valid_deliveries,
)
from shelfwright.plans.cache.recent import RECENT_ITEM_COUNT
from shelfwright.plans.cache.refresh import (
    enqueue_refresh,
    find_uncached_recent_products,
)
from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.queue import QueueFolder
from shelfwright.sources.schemas import DELIVERIES
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.memory import DeduplicationStore, SessionTable
from shelfwright.streaming.runner import TriggerConfig, consume_stream


class CacheConsumer:
    """Writes valid deliveries to the cache table and invalid ones to a quarantine table."""

    def __init__(self, spark: SparkSession, output_dir: str, lifetime: timedelta):
        self.spark = spark
        self.cache = CacheTable(spark, output_dir, lifetime)
        self.quarantine = StoredTable(
            spark, f"{output_dir}/unapplied_deliveries", DELIVERY_KEY
        )

    def handle(self, deliveries: DataFrame, batch: str) -> None:
        invalid_body = when(col("reason").isNotNull(), col("body")).alias("body")
        columns = [*DELIVERY_KEY, "sku", "payload", "reason", invalid_body]
        with ScratchTables(self.spark) as scratch:
            decoded = scratch.write(
                decode(repartition_small_scan(deliveries)).select(columns)
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.upsert(
                    filter_invalid_deliveries(decoded), batch
                ),
                lambda: self.cache.apply(filter_valid_deliveries(decoded), batch),
            )


def cache_apply_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lifetime: timedelta = CACHE_TTL,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream the product queue into the cache table, keeping the latest delivery per SKU."""
    output_dir = output_dir or new_scratch_path(spark)
    consumer = CacheConsumer(spark, output_dir, lifetime)
    deliveries = Shop(spark, data_dir).stream(DELIVERIES, pace.files_per_batch)
    consume_stream(deliveries, consumer.handle, output_dir, "cache_apply", pace)
    return consumer.cache.entries().drop("written_by")


def consume_queue_folder(
    spark: SparkSession, output_dir: str, delivered_at: datetime, lifetime: timedelta
) -> None:
    """Update the cache with messages enqueued under `output_dir` since the last checkpoint."""
    messages = QueueFolder(spark, f"{output_dir}/queue").stream()
    deliveries = messages.withColumn("delivered_at", timestamp_ntz_lit(delivered_at))
    consumer = CacheConsumer(spark, output_dir, lifetime)
    consume_stream(deliveries, consumer.handle, output_dir, "cache_queue")


def cache_refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    item_count: int = RECENT_ITEM_COUNT,
    lifetime: timedelta = CACHE_TTL,
) -> DataFrame:
    """Enqueue recently sold products that are not cached, consume the queue, and return the cache.

    Messages stay in the queue folder until this run or the next one consumes them. The result is a
    snapshot of the cache at `as_of`, even if the stored table contains later writes.
    """
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    cache = CacheTable(spark, output_dir, lifetime)
    cache.catch_up(shop.deliveries, as_of)
    cached = cache.live(as_of, shop.deliveries)
    uncached = find_uncached_recent_products(
        shop.items, cached, shop.catalog, as_of, item_count
    )
    queued = enqueue_refresh(uncached, as_of, output_dir).filter("found")
    consume_queue_folder(spark, output_dir, as_of, lifetime)
    refreshes = queued.select(
        timestamp_ntz_lit(as_of).alias("delivered_at"),
        build_product_message().alias("body"),
    )
    snapshot = cache.live(
        as_of, shop.deliveries.unionByName(refreshes, allowMissingColumns=True)
    )
    return (
        decode_cached_products(snapshot)
        .join(
            broadcast_if_small(queued.select("sku", "found"), item_count), "sku", "left"
        )
        .withColumn("refreshed", col("found").isNotNull())
        .drop("found", "cached_at")
    )


def cache_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lifetime: timedelta = CACHE_TTL,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize cache writes into the continuous periods during which each product was cached."""
    output_dir = output_dir or new_scratch_path(spark)
    dedup = DeduplicationStore(
        spark, f"{output_dir}/cache_writes", DELIVERY_KEY, "delivered_at"
    )
    periods = SessionTable(
        spark,
        f"{output_dir}/cached_periods",
        "sku",
        "cached_from",
        "last_write_at",
        lifetime,
    )

    def process_batch(deliveries: DataFrame, batch: str) -> None:
        writes = cache_writes(repartition_small_scan(deliveries)).select(
            "sku", *DELIVERY_KEY
        )
        time = col("delivered_at")
        columns = [
            time.alias("cached_from"),
            time.alias("last_write_at"),
            lit(1).alias("writes"),
        ]
        periods.add(dedup.admit(writes, batch).select("sku", *columns), batch)

    queue = Shop(spark, data_dir).stream(DELIVERIES, pace.files_per_batch)
    consume_stream(queue, process_batch, output_dir, "cache_expiry", pace)
    expires_at = (col("last_write_at") + lit(lifetime)).alias("expires_at")
    return periods.read().select("sku", "cached_from", expires_at, "writes")
