"""Streaming jobs for order lines: recently sold products and sliding-window demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from shelfwright.functions.numbers import sum_amount
from shelfwright.plans.cache.recent import (
    RECENT_ITEM_COUNT,
    get_latest_items,
    aggregate_by_sku,
    select_sold_items,
)
from shelfwright.plans.orders.terms import filter_simple_items
from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.sources.schemas import ITEMS
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.runner import TriggerConfig, consume_stream

WINDOW_LENGTH = timedelta(hours=6)
WINDOW_STEP = timedelta(hours=3)


def assign_sliding_windows(
    items: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Expand each simple item with a non-null SKU into one row per window that contains it."""
    durations = [f"{duration.total_seconds()} seconds" for duration in (length, step)]
    return (
        filter_simple_items(items)
        .dropna(subset=["sku"])
        .select(
            window("created_at", *durations)["start"].alias("window_start"),
            "sku",
            lit(1).alias("item_count"),
            col("qty_ordered").alias("units"),
        )
    )


def window_totals(rows: DataFrame) -> DataFrame:
    """Sum item counts and units per window and SKU, from item rows or partial aggregates."""
    return rows.groupBy("window_start", "sku").agg(
        F.sum("item_count").alias("item_count"), sum_amount("units").alias("units")
    )


def sku_demand_window_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: timedelta = WINDOW_LENGTH,
    step: timedelta = WINDOW_STEP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track demand per SKU in sliding windows, with no cutoff for late-arriving items."""
    output_dir = output_dir or new_scratch_path(spark)
    windows = StoredTable(
        spark,
        f"{output_dir}/demand_windows",
        key=["window_start", "sku"],
        sorted_by="window_start",
    )

    def process_batch(rows: DataFrame, batch: str) -> None:
        windows.merge(rows, window_totals, batch)

    items = Shop(spark, data_dir).stream(ITEMS, pace.files_per_batch)
    consume_stream(
        assign_sliding_windows(items, length, step),
        process_batch,
        output_dir,
        "demand_window",
        pace,
    )
    return windows.read()


def recent_products_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    item_count: int = RECENT_ITEM_COUNT,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish the list of recently sold products after each batch of order lines.

    Only the latest `item_count` items are kept as state, since an evicted item cannot requalify.
    """
    output_dir = output_dir or new_scratch_path(spark)
    state_table = StoredTable(spark, f"{output_dir}/newest_items")
    output_table = StoredTable(spark, f"{output_dir}/recent_products")

    def process_batch(sold_items: DataFrame, batch: str) -> None:
        existing = state_table.read_existing()
        candidates = (
            sold_items if existing is None else sold_items.unionByName(existing)
        )
        latest_items = state_table.replace(
            get_latest_items(candidates, item_count), batch
        )
        output_table.replace(aggregate_by_sku(latest_items), batch)

    items = Shop(spark, data_dir).stream(ITEMS, pace.files_per_batch)
    consume_stream(
        select_sold_items(items), process_batch, output_dir, "recent_products", pace
    )
    return output_table.read()
