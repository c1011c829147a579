"""Jobs that populate the cache and keep it in sync with the catalog."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, struct, when

from shelfwright.functions.logic import any_of
from shelfwright.functions.text import get_matching_names
from shelfwright.functions.times import DEFAULT_AS_OF
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.plans.cache.entries import (
    CACHE_TTL,
    CacheTable,
    decode_cached_products,
    get_unexpired_writes,
)
from shelfwright.plans.cache.messages import (
    build_product_message,
    build_product_payload,
)
from shelfwright.plans.cache.recent import RECENT_ITEM_COUNT, get_recently_sold_skus
from shelfwright.plans.catalog.products import (
    PRODUCT_FIELDS,
    products,
    get_products_for_skus,
)
from shelfwright.runtime.scratch import checkpoint, new_scratch_path
from shelfwright.sources.queue import QueueFolder
from shelfwright.sources.shop import Catalog, Shop
from shelfwright.sources.stored import StoredTable

log = logging.getLogger(__name__)

REPLACE, EVICT = "replace", "evict"


def find_uncached_recent_products(
    items: DataFrame,
    cached: DataFrame,
    catalog: Catalog,
    as_of: datetime,
    item_count: int,
) -> DataFrame:
    """Return recently sold SKUs not in `cached`, with product fields if `found` in the catalog."""
    recent_skus = checkpoint(
        get_recently_sold_skus(items, as_of, item_count).select("sku")
    )
    hits = cached.select("sku").join(
        broadcast_if_small(recent_skus, item_count), "sku", "left_semi"
    )
    catalog_products = get_products_for_skus(catalog, recent_skus, at_most=item_count)
    return (
        recent_skus.join(hits.distinct(), "sku", "left_anti")
        .join(catalog_products, "sku", "left")
        .select("sku", col("entity_id").isNotNull().alias("found"), *PRODUCT_FIELDS)
    )


def build_idempotency_token(job_name: str, as_of: datetime) -> Column:
    """Build a token per SKU and scheduled run so that reruns don't enqueue duplicates."""
    return concat(lit(f"{job_name} {as_of.isoformat()} "), "sku").alias("token")


def enqueue_refresh(uncached: DataFrame, as_of: datetime, output_dir: str) -> DataFrame:
    """Write the uncached products, enqueue those found in the catalog, and log the counts."""
    spark = uncached.sparkSession
    uncached = StoredTable(spark, f"{output_dir}/uncached_products").replace(uncached)
    found_products = uncached.filter("found")
    queued_count = QueueFolder(spark, f"{output_dir}/queue").send(
        found_products.select(
            build_idempotency_token("refresh", as_of),
            build_product_message().alias("body"),
        )
    )
    sku_count, unknown_count = uncached.agg(count("*"), count_if(~col("found"))).first()
    log.info(
        "%d skus not cached at %s: %d queued, %d unknown",
        sku_count,
        as_of,
        queued_count,
        unknown_count,
    )
    return uncached


def find_stale_entries(cached: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Return cached products changed or deleted in the catalog, with their current values."""
    entries = cached.select("sku", struct(*PRODUCT_FIELDS).alias("cached"))
    in_catalog = col("entity_id").isNotNull()
    differences = {
        field: in_catalog & ~col("cached")[field].eqNullSafe(col(field))
        for field in PRODUCT_FIELDS
    }
    return (
        entries.join(catalog_products, "sku", "left")
        .filter(~in_catalog | any_of(differences.values()))
        .select(
            "sku",
            when(in_catalog, REPLACE).otherwise(EVICT).alias("action"),
            get_matching_names(differences).alias("changed_fields"),
            col("cached.price").alias("cached_price"),
            *PRODUCT_FIELDS,
        )
    )


def recent_products_to_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    item_count: int = RECENT_ITEM_COUNT,
    lifetime: timedelta = CACHE_TTL,
    cache_dir: str | None = None,
) -> DataFrame:
    """Enqueue recently sold products that are missing from the cache and report unknown SKUs.

    The cache is read from `cache_dir` if given, otherwise rebuilt from queue deliveries.
    """
    shop = Shop(spark, data_dir)
    if cache_dir:
        cached = CacheTable(spark, cache_dir, lifetime).live(as_of, shop.deliveries)
    else:
        cached = get_unexpired_writes(shop.deliveries, as_of, lifetime)
    uncached = find_uncached_recent_products(
        shop.items, cached, shop.catalog, as_of, item_count
    )
    return enqueue_refresh(uncached, as_of, output_dir or new_scratch_path(spark))


def cache_warmup_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Enqueue the whole catalog to warm an empty cache. Idempotent for a given `as_of`."""
    output_dir = output_dir or new_scratch_path(spark)
    catalog_products = products(Shop(spark, data_dir).catalog)
    messages = checkpoint(
        catalog_products.select(
            "sku", "entity_id", build_product_message().alias("message")
        )
    )
    QueueFolder(spark, f"{output_dir}/queue").send(
        messages.select(
            build_idempotency_token("warm-up", as_of), col("message").alias("body")
        )
    )
    return messages


def cache_catalog_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lifetime: timedelta = CACHE_TTL,
) -> DataFrame:
    """Sync the cache with the catalog, replacing changed products and evicting deleted ones."""
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    cache = CacheTable(spark, output_dir, lifetime)
    cache.catch_up(shop.deliveries, as_of)
    cached = decode_cached_products(cache.live(as_of, shop.deliveries))
    changes = StoredTable(spark, f"{output_dir}/cache_changes").replace(
        find_stale_entries(cached, products(shop.catalog))
    )
    payload = when(col("action") == REPLACE, build_product_payload())
    cache.correct(changes.select("sku", payload.alias("payload")), as_of)
    return changes.select(
        "sku",
        "action",
        "changed_fields",
        "cached_price",
        col("price").alias("catalog_price"),
    )
