"""Hourly redelivery and lag metrics for the product queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, min_by

from shelfwright.functions.times import MILLISECOND, hour_start, whole_units_between
from shelfwright.operators.joins import lookup
from shelfwright.operators.spans import Span
from shelfwright.plans.cache.messages import DELIVERY_KEY
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.sources.schemas import DELIVERIES
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.memory import DeduplicationStore
from shelfwright.streaming.runner import TriggerConfig, consume_stream


def deliveries_to_messages(deliveries: DataFrame) -> DataFrame:
    """Convert each delivery to a message record with a delivery count of 1."""
    lag = whole_units_between(col("enqueued_at"), col("delivered_at"), MILLISECOND)
    return deliveries.select(
        *DELIVERY_KEY,
        hour_start(col("enqueued_at")).alias("hour_start"),
        lag.alias("lag_ms"),
        lit(1).alias("deliveries"),
    )


def combine_messages(messages: DataFrame) -> DataFrame:
    """Aggregate to one row per message, with its first delivery and total delivery count."""
    return messages.groupBy("message_id").agg(
        F.min("delivered_at").alias("delivered_at"),
        min_by("hour_start", "delivered_at").alias("hour_start"),
        min_by("lag_ms", "delivered_at").alias("lag_ms"),
        F.sum("deliveries").alias("deliveries"),
    )


def compute_hourly_metrics(messages: DataFrame) -> DataFrame:
    """Aggregate message counts, delivery counts and lag by enqueue hour."""
    return messages.groupBy("hour_start").agg(
        count("*").alias("messages"),
        count_if(col("deliveries") > 1).alias("redelivered"),
        F.sum("deliveries").alias("deliveries"),
        F.max("lag_ms").alias("max_lag_ms"),
        avg("lag_ms").alias("mean_lag_ms"),
    )


class DeliveryMonitor:
    """Deduplicates deliveries and maintains per-message aggregates and hourly metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._seen = DeduplicationStore(
            spark, f"{path}/queue_deliveries", DELIVERY_KEY, "delivered_at"
        )
        self.messages = StoredTable(
            spark, f"{path}/queue_messages", key=["message_id"], sorted_by="message_id"
        )
        self.hours = StoredTable(spark, f"{path}/queue_hours", key=["hour_start"])

    def handle(self, deliveries: DataFrame, batch: str) -> None:
        """Merge a batch of deliveries and recompute the metrics for the affected hours.

        Recomputation is needed because a late-arriving first delivery can lower a message's lag or
        move the message to another hour.
        """
        updates = deliveries_to_messages(self._seen.admit(deliveries, batch))
        redelivered = self.messages.read_matching(updates, before=batch)
        self.messages.merge(updates, combine_messages, batch)
        if redelivered is None:
            self.hours.upsert(compute_hourly_metrics(self.messages.read()), batch)
            return
        with ScratchTables(self.spark) as scratch:
            hours = scratch.write(
                updates.unionByName(redelivered).select("hour_start").distinct()
            )
            pruned = self.messages.read().filter(
                Span.of(hours, "hour_start").holds("hour_start")
            )
            metrics = compute_hourly_metrics(
                lookup(pruned, hours, "hour_start", "left_semi")
            )
            self.hours.upsert(metrics, batch, delete=hours)


def queue_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream the product queue and maintain hourly redelivery and delivery lag metrics."""
    output_dir = output_dir or new_scratch_path(spark)
    monitor = DeliveryMonitor(spark, output_dir)
    deliveries = (
        Shop(spark, data_dir).stream(DELIVERIES, pace.files_per_batch).drop("body")
    )
    consume_stream(deliveries, monitor.handle, output_dir, "queue_delivery", pace)
    return monitor.hours.read()
