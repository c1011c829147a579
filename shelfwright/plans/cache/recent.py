"""Find recently sold SKUs from the latest simple order items."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from shelfwright.functions.times import (
    DEFAULT_AS_OF,
    timestamp_ntz_lit,
    time_bucket_index,
    time_bucket_start,
)
from shelfwright.operators.groups import top_n_per_group
from shelfwright.operators.ordered import (
    next_non_null,
    range_partition,
    with_running_aggregates,
    total,
)
from shelfwright.plans.orders.terms import filter_simple_items
from shelfwright.sources.shop import Shop

# How often the cache refresh runs and how many recent items it considers.
REFRESH_INTERVAL = timedelta(minutes=30)
RECENT_ITEM_COUNT = 100


def newest_first() -> list[Column]:
    """Return sort columns that order items newest first, breaking ties by order and item ID."""
    return [desc("created_at"), asc("order_id"), asc("item_id")]


def select_sold_items(items: DataFrame) -> DataFrame:
    """Select the SKU and sort columns of simple order items."""
    return filter_simple_items(items).select("sku", "created_at", "order_id", "item_id")


def get_latest_items(sold_items: DataFrame, item_count: int) -> DataFrame:
    """Return the latest sold items. Duplicate and null SKUs count toward the limit."""
    return sold_items.orderBy(*newest_first()).limit(item_count)


def aggregate_by_sku(sold_items: DataFrame) -> DataFrame:
    """Return the item count and last sale time for each non-null SKU."""
    return (
        sold_items.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(count("*").alias("item_count"), F.max("created_at").alias("last_sold_at"))
    )


def get_recently_sold_skus(
    items: DataFrame, as_of: datetime, item_count: int
) -> DataFrame:
    """Return the SKUs of the latest `item_count` items sold at or before `as_of`."""
    sold_items = select_sold_items(items).filter(
        col("created_at") <= timestamp_ntz_lit(as_of)
    )
    return aggregate_by_sku(get_latest_items(sold_items, item_count))


def get_recently_sold_skus_per_run(
    items: DataFrame, item_count: int, interval: timedelta
) -> DataFrame:
    """Like `get_recently_sold_skus`, but for every scheduled run from the first item to the last.

    An item can only be recent if it ranks in the top `item_count` at its first run. These candidates
    are numbered oldest to newest, and each run joins to its last `item_count` sequence numbers.
    """
    adjusted_time = col("created_at") - lit(timedelta(microseconds=1))
    sold_items = select_sold_items(items).withColumn(
        "run", time_bucket_index(adjusted_time, interval) + 1
    )
    runs = sold_items.groupBy("run").agg(
        least(count("*"), lit(item_count)).alias("candidates")
    )
    runs = with_running_aggregates(
        range_partition(runs, [], ["run"]),
        [],
        reached=total(col("candidates")),
        next_run=next_non_null(col("run")),
    )
    candidates = (
        top_n_per_group(sold_items, ["run"], newest_first(), item_count, "place")
        .join(runs, "run")
        .select("sku", (col("reached") - col("place") + 1).alias("number"))
        .filter(col("sku").isNotNull())
    )
    sequence_numbers = sequence(
        greatest(col("reached") - item_count + 1, lit(1)), "reached"
    )
    # Forward-fill results across runs that have no new items.
    unchanged_until = coalesce(col("next_run") - 1, "run")
    return (
        runs.select(
            "run",
            unchanged_until.alias("until"),
            explode(sequence_numbers).alias("number"),
        )
        .join(candidates, "number")
        .groupBy("run", "until", "sku")
        .agg(count("*").alias("item_count"))
        .withColumn("run", explode(sequence("run", "until")))
        .select(
            time_bucket_start(col("run"), interval).alias("run_at"), "sku", "item_count"
        )
    )


def recent_products(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    item_count: int = RECENT_ITEM_COUNT,
) -> DataFrame:
    """Return the recently sold SKUs that the cache refresh keeps warm at `as_of`."""
    return get_recently_sold_skus(Shop(spark, data_dir).items, as_of, item_count)


def recent_products_backfill(
    spark: SparkSession,
    data_dir: str,
    item_count: int = RECENT_ITEM_COUNT,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Backfill the recently sold SKUs for every past refresh run."""
    return get_recently_sold_skus_per_run(
        Shop(spark, data_dir).items, item_count, interval
    )
