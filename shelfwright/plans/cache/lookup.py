"""Serve product requests from the cache, falling back to the catalog on a miss."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from shelfwright.functions.times import HOUR, hour_start
from shelfwright.operators.joins import as_of_join, lookup
from shelfwright.operators.spans import Span, build_pruning_filter
from shelfwright.plans.cache.entries import (
    CACHE_TTL,
    CacheTable,
    decode_cached_products,
)
from shelfwright.plans.cache.messages import (
    DELIVERY_KEY,
    cache_writes,
    build_product_message,
)
from shelfwright.plans.calls import product_requests
from shelfwright.plans.catalog.products import (
    PRODUCT_FIELDS,
    get_catalog_skus,
    products,
)
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.sources.queue import QueueFolder
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

CACHE = "cache"
DATABASE = "database"
MISSING = "missing"
REQUEST_SCHEMA = "call_id bigint, sku string, called_at timestamp_ntz"
CANDIDATE_TTL_HOURS = (1, 3, 6, 12, 24, 36, 48, 72, 168)


def with_cache_entry(
    requests: DataFrame, writes: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Add `cached`: the SKU's latest write as of the request time, or null if absent or expired."""
    request_events = requests.withColumnsRenamed({"called_at": "at", "call_id": "id"})
    write_events = writes.distinct().withColumnsRenamed(
        {"delivered_at": "at", "message_id": "id"}
    )
    is_unexpired = col("at") < col("write.at") + lit(lifetime)
    return (
        as_of_join(
            request_events,
            write_events,
            key="sku",
            time="at",
            tie_break="id",
            into="write",
        )
        .select(
            *request_events.columns, when(is_unexpired, col("write")).alias("cached")
        )
        .withColumnsRenamed({"at": "called_at", "id": "call_id"})
    )


def get_candidate_writes(
    requests: DataFrame, deliveries: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Return writes that could serve a request, pruning the rest at the scan before decoding."""
    time_range = Span.of(requests, "called_at").widened(before=lifetime)
    return cache_writes(deliveries.filter(time_range.holds("delivered_at")))


def lookup_in_deliveries(
    requests: DataFrame,
    deliveries: DataFrame,
    lifetime: timedelta,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the hits (with product fields) and misses against a cache rebuilt from deliveries.

    Requests are joined to writes using only key columns. Product fields are then fetched for hits.
    """
    writes = get_candidate_writes(requests, deliveries, lifetime).drop(
        "payload", "enqueued_at"
    )
    writes = scratch.write(writes.withColumn("entry", monotonically_increasing_id()))
    joined = with_cache_entry(
        requests, writes.select("sku", *DELIVERY_KEY, "entry"), lifetime
    )
    joined = joined.select(*requests.columns, "cached.entry")
    hits = lookup(joined, writes.select("entry", *PRODUCT_FIELDS), "entry", "inner")
    is_miss = col("entry").isNull()
    return hits.filter(~is_miss).drop("entry"), joined.filter(is_miss).drop("entry")


def lookup_in_cache_table(
    requests: DataFrame, cache: CacheTable
) -> tuple[DataFrame, DataFrame]:
    """Like `lookup_in_deliveries`, but for a cache table holding only each SKU's current entry."""
    entries = cache.entries().filter(build_pruning_filter(requests, "sku"))
    entries = decode_cached_products(
        entries.join(requests.select("sku").distinct(), "sku", "left_semi")
    )
    joined = lookup(requests, entries, "sku")
    called_at = col("called_at")
    is_hit = coalesce(
        (col("cached_at") <= called_at) & (called_at < col("expires_at")), lit(False)
    )
    hits = joined.filter(is_hit).select(*requests.columns, *PRODUCT_FIELDS)
    return hits, joined.filter(~is_hit).select(requests.columns)


def product_answers(
    hits: DataFrame, misses: DataFrame, catalog_products: DataFrame
) -> DataFrame:
    """Union cache hits with catalog lookups for the misses, tagging each row with its `source`.

    Hits are returned as cached. Nulls aren't filled from the catalog, which may lack the product.
    """
    source = when(col("entity_id").isNotNull(), DATABASE).otherwise(MISSING)
    catalog_results = lookup(misses, catalog_products, "sku").withColumn(
        "source", source
    )
    responses = hits.withColumn("source", lit(CACHE)).unionByName(
        catalog_results.drop("entity_id")
    )
    return responses.select(*misses.columns, "source", *PRODUCT_FIELDS)


def compute_hourly_hit_rates(
    requests: DataFrame, deliveries: DataFrame, entities: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Compute request counts by source and the cache hit rate for each clock hour."""
    writes = get_candidate_writes(requests, deliveries, lifetime).select(
        "sku", *DELIVERY_KEY
    )
    sku_counts = (
        with_cache_entry(requests, writes, lifetime)
        .groupBy(hour_start(col("called_at")).alias("hour_start"), "sku")
        .agg(count("*").alias("requests"), count("cached").alias("hits"))
    )
    catalog_skus = get_catalog_skus(entities).withColumn("listed", lit(True))
    miss_count = col("requests") - col("hits")
    return (
        lookup(sku_counts, catalog_skus, "sku")
        .groupBy("hour_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("hits").alias("hits"),
            F.sum(when(col("listed"), miss_count).otherwise(0)).alias("database_reads"),
            F.sum(when(col("listed"), 0).otherwise(miss_count)).alias("not_found"),
        )
        .withColumn("hit_rate", col("hits") / col("requests"))
    )


def count_hits_by_ttl(
    requests: DataFrame,
    deliveries: DataFrame,
    catalog_products: DataFrame,
    hours: Sequence[int],
) -> DataFrame:
    """Count the total and stale hits that the same writes would produce under each TTL.

    A request matches the same write regardless of TTL, so a single join covers all TTLs.
    """

    def build_ttl_metrics(lifetime_hours: int) -> Column:
        is_hit = col("called_at") < col("cached.at") + lit(lifetime_hours * HOUR)
        return struct(
            lit(lifetime_hours).alias("lifetime_hours"),
            count("*").alias("requests"),
            count_if(is_hit).alias("hits"),
            count_if(is_hit & col("cached.outdated")).alias("outdated_hits"),
        )

    product_struct = struct(*PRODUCT_FIELDS)
    catalog_values = catalog_products.select("sku", product_struct.alias("listed"))
    is_stale = ~product_struct.eqNullSafe(col("listed"))
    writes = lookup(cache_writes(deliveries), catalog_values, "sku").select(
        "sku", *DELIVERY_KEY, is_stale.alias("outdated")
    )
    return (
        with_cache_entry(requests, writes, max(hours) * HOUR)
        .agg(array(*map(build_ttl_metrics, hours)).alias("figures"))
        .select(inline("figures"))
        .filter(col("requests") > 0)
        .withColumn("hit_rate", col("hits") / col("requests"))
    )


def product_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_path: str | None = None,
    lifetime: timedelta = CACHE_TTL,
    cache_dir: str | None = None,
) -> DataFrame:
    """Serve product requests and enqueue products read from the catalog for caching.

    Requests come from the HTTP log or from a Parquet table with `sku`, `called_at` and an
    optional `call_id`. The cache is rebuilt from queue deliveries unless `cache_dir` points to a
    cache table, which also reflects refreshes and evictions.
    """
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    if requests_path:
        raw_requests = spark.read.schema(REQUEST_SCHEMA).parquet(requests_path)
        call_id = coalesce("call_id", xxhash64("sku", "called_at"))
        requests = raw_requests.withColumn("call_id", call_id).distinct()
    else:
        requests = product_requests(shop.api_calls)
    with ScratchTables(spark) as scratch:
        if cache_dir:
            hits, misses = lookup_in_cache_table(requests, CacheTable(spark, cache_dir))
        else:
            hits, misses = lookup_in_deliveries(
                requests, shop.deliveries, lifetime, scratch
            )
        responses = StoredTable(spark, f"{output_dir}/product_answers").replace(
            product_answers(hits, misses, products(shop.catalog))
        )
    # Call IDs can repeat across request tables, so the ID alone isn't a safe idempotency token.
    token = concat_ws(" ", lit("lookup"), "called_at", "call_id", "sku").alias("token")
    QueueFolder(spark, f"{output_dir}/queue").send(
        responses.filter(col("source") == DATABASE).select(
            token, build_product_message().alias("body")
        )
    )
    return responses.drop("called_at")


def cache_hit_rate_hourly(
    spark: SparkSession, data_dir: str, lifetime: timedelta = CACHE_TTL
) -> DataFrame:
    """Report the hourly cache hit rate for product requests."""
    shop = Shop(spark, data_dir)
    requests = product_requests(shop.api_calls)
    return compute_hourly_hit_rates(
        requests, shop.deliveries, shop.product_entities, lifetime
    )


def cache_lifetime_tradeoff(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = CANDIDATE_TTL_HOURS
) -> DataFrame:
    """Compare hit rates and stale hit counts across candidate cache TTLs.

    A hit is stale if the cached product differs from the current catalog.
    """
    shop = Shop(spark, data_dir)
    requests = product_requests(shop.api_calls)
    return count_hits_by_ttl(requests, shop.deliveries, products(shop.catalog), hours)
