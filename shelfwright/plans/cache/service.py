"""Apply deliveries, refreshes and requests to a shared cache table in event-time order.

Events are not processed sequentially per SKU. A delivery always overwrites the previous entry, so
deliveries split a SKU's timeline into independent segments. Each lookup (a refresh or request) is
as-of joined to the write that starts its segment. Once that write expires, the segment's remaining
lookups are modeled as leases: a miss populates the cache for the lookups that follow it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfwright.functions.times import timestamp_ntz_lit
from shelfwright.operators.joins import as_of_join, lookup
from shelfwright.operators.leases import assign_leases
from shelfwright.operators.spans import Span
from shelfwright.plans.cache.entries import (
    CACHE_TTL,
    DELIVERY,
    REFRESH,
    REQUEST,
    CacheTable,
)
from shelfwright.plans.cache.lookup import CACHE, DATABASE, MISSING
from shelfwright.plans.cache.messages import (
    decode,
    filter_invalid_deliveries,
    parse_payloads,
    build_product_payload,
)
from shelfwright.plans.cache.recent import (
    RECENT_ITEM_COUNT,
    REFRESH_INTERVAL,
    get_recently_sold_skus_per_run,
)
from shelfwright.plans.calls import get_product_calls
from shelfwright.plans.catalog.products import PRODUCT_FIELDS, get_products_for_skus
from shelfwright.runtime.scratch import (
    batch_scratch,
    checkpoint_to_parquet,
    new_scratch_path,
)
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.shop import Catalog, Shop
from shelfwright.sources.stored import StoredTable

# Columns that identify an event. All SKU rows of one refresh belong to the same event.
_EVENT_COLUMNS = ["kind", "event_id", "occurred_at"]
_WRITE_KEY = ["sku", "at", "turn"]
_ENTRY_COLUMNS = [*PRODUCT_FIELDS, "expires_at", "written_by"]


def build_base_writes(
    decoded: DataFrame, existing_entries: DataFrame | None, lifetime: timedelta
) -> DataFrame:
    """Build the writes that don't depend on lookups: valid deliveries and existing cache entries.

    Evictions and unparseable entries are treated as writes that expire immediately.
    """
    writes = decoded.filter(isnull("reason")).select(
        "sku",
        col("delivered_at").alias("at"),
        "message_id",
        *PRODUCT_FIELDS,
        (col("delivered_at") + lit(lifetime)).alias("expires_at"),
        lit(DELIVERY).alias("written_by"),
    )
    if existing_entries is not None:
        parsed = parse_payloads(
            existing_entries.withColumnsRenamed({"sku": "key", "cached_at": "at"})
        )
        expires_at = when(isnull("reason"), col("expires_at")).otherwise(col("at"))
        entries = parsed.withColumns({"sku": col("key"), "expires_at": expires_at})
        writes = writes.union(entries.select(writes.columns))
    tiebreaker = _build_tiebreaker(isnull("message_id"), zeroifnull("message_id"))
    return (
        writes.withColumn("turn", tiebreaker)
        .drop("message_id")
        .dropDuplicates(_WRITE_KEY)
    )


def resolve_lookups(
    lookups: DataFrame, writes: DataFrame, catalog: Catalog, lifetime: timedelta
) -> DataFrame:
    """Add each lookup's `source`, the entry it read or created, and the `payload` if created.

    `lookups` has `kind`, `event_id`, `sku` and `at`; `writes` is persisted `build_base_writes` output.
    Only keys and timestamps are sorted. Product fields are joined after the lookups are matched.
    """
    with_tiebreaker = lookups.withColumn(
        "turn", _build_tiebreaker(col("kind") == REQUEST, col("event_id"))
    )
    write_times = writes.select(*_WRITE_KEY, "expires_at")
    joined = checkpoint_to_parquet(
        as_of_join(with_tiebreaker, write_times, "sku", "at", "turn", into="write")
    )
    is_hit = coalesce(col("at") < col("write.expires_at"), lit(False))

    entries = writes.select(
        "sku", struct("at", "turn", "expires_at").alias("write"), *_ENTRY_COLUMNS
    )
    hits = lookup(joined.filter(is_hit), entries, ["sku", "write"], "inner")
    hits = hits.select(*lookups.columns, lit(CACHE).alias("source"), *_ENTRY_COLUMNS)

    misses = joined.filter(~is_hit).withColumn("stretch", struct("sku", "write.at"))
    missed_skus = checkpoint_to_parquet(misses.select("sku").distinct())
    catalog_products = checkpoint_to_parquet(
        get_products_for_skus(catalog, missed_skus, missed_skus.count())
    )
    with_leases = assign_leases(misses, "stretch", "at", "turn", lifetime)
    in_catalog = isnotnull("entity_id")
    source = (
        when(~in_catalog, MISSING).when(col("opens_lease"), DATABASE).otherwise(CACHE)
    )
    written_by = when(col("opened_by.is_later"), REQUEST).otherwise(REFRESH)
    resolved_misses = lookup(with_leases, catalog_products, "sku").select(
        *lookups.columns,
        source.alias("source"),
        *PRODUCT_FIELDS,
        when(in_catalog, col("lease_end")).alias("expires_at"),
        when(in_catalog, written_by).alias("written_by"),
        when(source == DATABASE, build_product_payload()).alias("payload"),
    )
    return resolved_misses.unionByName(hits, allowMissingColumns=True)


class CacheService:
    """Maintains the cache table, the responses served and a log of processed events.

    Each batch is written atomically to a write-ahead journal, then applied idempotently to each
    table. The next run therefore completes an interrupted one, regardless of its own cutoff time.
    """

    def __init__(self, spark: SparkSession, path: str, lifetime: timedelta = CACHE_TTL):
        self.spark = spark
        self.cache = CacheTable(spark, path, lifetime)
        self.answers = StoredTable(spark, f"{path}/service_answers")
        self.quarantine = StoredTable(spark, f"{path}/service_invalid_deliveries")
        self._handled = StoredTable(
            spark, f"{path}/service_events", sorted_by="occurred_at"
        )
        self._journal = StoredTable(spark, f"{path}/service_journal")

    def run(
        self,
        deliveries: DataFrame,
        refreshes: DataFrame,
        requests: DataFrame,
        catalog: Catalog,
        until: datetime | None = None,
    ) -> None:
        """Process all pending events, or only those at or before `until` if given."""
        self._apply_journal()
        deliveries = _add_event_columns(
            deliveries, DELIVERY, col("message_id"), "delivered_at"
        )
        refreshes = _add_event_columns(
            refreshes, REFRESH, lit(0).cast("long"), "run_at"
        )
        requests = _add_event_columns(requests, REQUEST, col("call_id"), "called_at")
        lookups = refreshes.select(*_EVENT_COLUMNS, "sku").union(
            requests.select(*_EVENT_COLUMNS, "sku")
        )
        processed = self._handled.read_existing()
        effective_at = col("occurred_at")
        if processed is not None:
            effective_at = greatest(
                effective_at, Span.of(processed, "occurred_at").last
            )
        lifetime = self.cache.lifetime
        with batch_scratch(self.spark) as scratch:
            decoded = scratch.write(
                decode(_filter_pending_events(deliveries, processed, until))
            )
            lookups = scratch.write(
                _filter_pending_events(lookups, processed, until)
                .distinct()
                .withColumn("at", effective_at)
            )
            existing_entries = self.cache.table.read_matching(lookups)
            writes = scratch.write(
                build_base_writes(decoded, existing_entries, lifetime)
            )
            delivery_results = decoded.select(
                *_EVENT_COLUMNS,
                "sku",
                col("delivered_at").alias("at"),
                "message_id",
                "reason",
                when(isnull("reason"), col("payload")).alias("payload"),
                when(isnotnull("reason"), col("body")).alias("body"),
            )
            lookup_results = resolve_lookups(lookups, writes, catalog, lifetime)
            self._journal.replace(
                lookup_results.unionByName(delivery_results, allowMissingColumns=True)
            )
        self._apply_journal()

    def _apply_journal(self) -> None:
        if (journal := self._journal.read_existing()) is None:
            return
        batch_id = f"service-{len(self._journal.commits())}"
        journal = journal.withColumnRenamed("at", "delivered_at")
        writes = journal.filter(isnotnull("payload")).withColumn(
            "written_by", col("kind")
        )
        responses = journal.filter(col("kind") == REQUEST).select(
            col("event_id").alias("call_id"), "sku", "source", *_ENTRY_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: self.cache.apply(writes, batch_id),
            lambda: self.answers.append(responses, batch_id),
            lambda: self.quarantine.append(
                filter_invalid_deliveries(journal), batch_id
            ),
            lambda: self._handled.append(
                journal.select(_EVENT_COLUMNS).distinct(), batch_id
            ),
        )


def product_cache_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime | None = None,
    lifetime: timedelta = CACHE_TTL,
    item_count: int = RECENT_ITEM_COUNT,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Process deliveries, refreshes and product requests against one cache table, up to `until`.

    On timestamp ties, deliveries come first, then refreshes, then requests. A refresh or request
    that misses caches the catalog product immediately; if it arrives late, it takes effect at the
    latest processed event time. Returns the responses from all runs so far.
    """
    shop = Shop(spark, data_dir)
    service = CacheService(spark, output_dir or new_scratch_path(spark), lifetime)
    with batch_scratch(spark) as scratch:
        refreshes = scratch.write(
            get_recently_sold_skus_per_run(shop.items, item_count, interval)
        )
        service.run(
            shop.deliveries,
            refreshes,
            get_product_calls(shop.api_calls),
            shop.catalog,
            until,
        )
    return service.answers.read()


def _add_event_columns(
    df: DataFrame, kind: str, event_id: Column, time_col: str
) -> DataFrame:
    return df.withColumns(
        dict(zip(_EVENT_COLUMNS, (lit(kind), event_id, col(time_col))))
    )


def _filter_pending_events(
    events: DataFrame, processed: DataFrame | None, until: datetime | None
) -> DataFrame:
    """Return unprocessed events up to `until`, using only key columns in the anti join."""
    if until is not None:
        events = events.filter(col("occurred_at") <= timestamp_ntz_lit(until))
    if processed is None:
        return events
    pending_keys = checkpoint_to_parquet(
        events.select(_EVENT_COLUMNS).join(processed, _EVENT_COLUMNS, "left_anti")
    )
    events_in_range = events.filter(
        Span.of(pending_keys, "occurred_at").holds("occurred_at")
    )
    return events_in_range.join(pending_keys, _EVENT_COLUMNS, "left_semi")


def _build_tiebreaker(is_later: Column, event_id: Column) -> Column:
    """Build a sort key that breaks timestamp ties by event kind (`is_later` last), then by ID."""
    return struct(is_later.alias("is_later"), event_id.alias("number"))
