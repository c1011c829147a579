"""Cache entries: the latest write for each SKU, valid until its TTL expires."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from shelfwright.functions.times import DEFAULT_AS_OF, timestamp_ntz_lit
from shelfwright.operators.groups import last_by
from shelfwright.plans.cache.messages import cache_writes, parse_payloads
from shelfwright.plans.catalog.products import PRODUCT_FIELDS
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

# How long a product stays cached after a write.
CACHE_TTL = timedelta(hours=36)

# Source of an entry: the queue consumer, a catalog refresh job, or a request that missed the cache.
DELIVERY = "delivery"
REFRESH = "refresh"
REQUEST = "request"

_RECENCY_ORDER = ("cached_at", "message_id IS NULL", "message_id")


def get_unexpired_writes(
    deliveries: DataFrame, as_of: datetime, lifetime: timedelta
) -> DataFrame:
    """Return writes still live at `as_of`. Others are filtered at the scan and never decoded."""
    delivered_at = col("delivered_at")
    is_unexpired = (delivered_at > timestamp_ntz_lit(as_of - lifetime)) & (
        delivered_at <= timestamp_ntz_lit(as_of)
    )
    return cache_writes(deliveries.filter(is_unexpired))


def get_live_entries(
    deliveries: DataFrame, as_of: datetime, lifetime: timedelta
) -> DataFrame:
    """Return the products cached at `as_of`, taking all fields from each SKU's latest write."""
    writes = get_unexpired_writes(deliveries, as_of, lifetime).drop(
        "payload", "enqueued_at"
    )
    return last_by(writes, ["sku"], ["delivered_at", "message_id"]).select(
        "sku",
        *PRODUCT_FIELDS,
        (col("delivered_at") + lit(lifetime)).alias("expires_at"),
    )


class CacheTable:
    """The persisted cache, one entry per SKU. Expired entries are kept; readers check `expires_at`.

    The latest write per SKU wins regardless of arrival order, so a batch is written without reading
    existing data. A write without a `message_id` is a correction, and takes precedence over
    deliveries with the same timestamp. An eviction is a correction with a null payload (a
    tombstone), which a replay cannot undo.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, lifetime: timedelta = CACHE_TTL
    ):
        self.table = StoredTable(
            spark, f"{output_dir}/cache", ["sku"], "sku", newest_by=_RECENCY_ORDER
        )
        self.lifetime = lifetime

    def apply(self, writes: DataFrame, batch_id: str | None = None) -> None:
        """Upsert writes, which are rows of `sku`, `message_id`, `payload` and `delivered_at`.

        If there is no `written_by` column, writes with a null `message_id` count as refreshes.
        """
        self.table.upsert(self._latest_entries(writes), batch_id)

    def catch_up(self, deliveries: DataFrame, as_of: datetime) -> None:
        """Apply the deliveries that are still live at `as_of`."""
        self.apply(get_unexpired_writes(deliveries, as_of, self.lifetime))

    def correct(self, payloads: DataFrame, as_of: datetime) -> None:
        """Set the `payload` of each `sku`, effective from `as_of`. A null payload evicts it."""
        correction_cols = {
            "message_id": lit(None).cast("long"),
            "delivered_at": timestamp_ntz_lit(as_of),
        }
        self.apply(payloads.withColumns(correction_cols))

    def entries(self) -> DataFrame:
        """Return all entries that haven't been evicted, including expired ones."""
        return self.table.read().filter(col("payload").isNotNull())

    def live(self, as_of: datetime, deliveries: DataFrame | None = None) -> DataFrame:
        """Return the entries written at or before `as_of` that haven't expired by then.

        A later write overwrites the entry that its SKU had at `as_of`. That entry is rebuilt from
        `deliveries` if provided; otherwise the SKU is treated as absent.
        """
        is_written_later = col("cached_at") > timestamp_ntz_lit(as_of)
        live_entries = self.entries().filter(
            ~is_written_later & (col("expires_at") > timestamp_ntz_lit(as_of))
        )
        overwritten_skus = self.table.read().filter(is_written_later).select("sku")
        if deliveries is None or overwritten_skus.isEmpty():
            return live_entries
        rebuilt_entries = self._latest_entries(
            get_unexpired_writes(deliveries, as_of, self.lifetime)
        )
        return live_entries.unionByName(
            rebuilt_entries.join(overwritten_skus, "sku", "left_semi")
        )

    def _latest_entries(self, writes: DataFrame) -> DataFrame:
        if "written_by" not in writes.columns:
            write_source = when(isnull("message_id"), REFRESH).otherwise(DELIVERY)
            writes = writes.withColumn("written_by", write_source)
        entries = writes.select(
            "sku",
            "message_id",
            "payload",
            col("delivered_at").alias("cached_at"),
            (col("delivered_at") + lit(self.lifetime)).alias("expires_at"),
            "written_by",
        )
        return last_by(entries, ["sku"], list(map(expr, _RECENCY_ORDER)))


def decode_cached_products(entries: DataFrame) -> DataFrame:
    """Decode cache entries into products, dropping entries with invalid payloads."""
    valid_entries = parse_payloads(entries.drop("sku")).filter(col("reason").isNull())
    return valid_entries.select("sku", *PRODUCT_FIELDS, "cached_at", "expires_at")


def cache_live(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lifetime: timedelta = CACHE_TTL,
) -> DataFrame:
    """Return the products cached at `as_of`, rebuilt from the queue's deliveries."""
    return get_live_entries(Shop(spark, data_dir).deliveries, as_of, lifetime)
