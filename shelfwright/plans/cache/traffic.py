"""Analyze product lookup traffic to size the cache and explain cache misses."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, to_date

from shelfwright.functions.numbers import coalesce_zero
from shelfwright.functions.sketches import distinct_sketch, estimate_distinct_count
from shelfwright.functions.times import HOUR, time_bucket_index, time_bucket_start
from shelfwright.operators.edits import find_one_edit_neighbours
from shelfwright.operators.joins import lookup
from shelfwright.plans.cache.entries import CACHE_TTL
from shelfwright.plans.calls import product_requests
from shelfwright.plans.catalog.products import get_catalog_skus
from shelfwright.runtime.scratch import checkpoint
from shelfwright.sources.shop import Shop


def get_requests_with_sku(api_calls: DataFrame) -> DataFrame:
    """Return product requests with a non-null SKU."""
    return product_requests(api_calls).filter(col("sku").isNotNull())


def suggest_sku_corrections(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Return unknown requested SKUs, suggesting a catalog SKU at edit distance 1 if any."""
    catalog_skus = checkpoint(get_catalog_skus(entities))
    sku_counts = requests.groupBy("sku").agg(count("*").alias("requests"))
    unknown_skus = checkpoint(
        sku_counts.join(catalog_skus, "sku", "left_anti").withColumnRenamed(
            "sku", "text"
        )
    )
    fuzzy_matches = find_one_edit_neighbours(
        unknown_skus.select("text"), catalog_skus.toDF("word")
    )
    return unknown_skus.join(fuzzy_matches, "text", "left").select(
        col("text").alias("requested_sku"),
        "requests",
        coalesce_zero("neighbours").alias("candidates"),
        col("smallest").alias("suggested_sku"),
    )


def find_hot_skus(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the SKUs that account for at least `min_share` of a day's requests.

    Partial aggregation before the shuffle makes counting cheaper than the earlier deduplication
    of the log. A sketch would save nothing here, so the counts are exact.
    """
    call_date = to_date("called_at").alias("call_date")
    sku_counts = requests.groupBy(call_date, "sku").agg(count("*").alias("requests"))
    daily_totals = sku_counts.groupBy("call_date").agg(
        F.sum("requests").alias("day_requests")
    )
    is_hot = col("requests") >= col("day_requests") * lit(Decimal(str(min_share)))
    return lookup(sku_counts, daily_totals, "call_date").filter(is_hot)


def estimate_working_set_sizes(requests: DataFrame, lifetime: timedelta) -> DataFrame:
    """Count requests and estimate distinct SKUs over a `lifetime` window that slides hourly.

    Requests are pre-aggregated into hourly sketches, so only sketches are replicated across windows.
    """
    window_hours, remainder = divmod(lifetime, HOUR)
    if window_hours < 1 or remainder:
        raise ValueError(
            f"the lifetime must be a positive number of whole hours, not {lifetime}"
        )
    hourly = requests.groupBy(
        time_bucket_index(col("called_at"), HOUR).alias("hour")
    ).agg(count("*").alias("requests"), distinct_sketch("sku").alias("skus"))
    return (
        hourly.withColumn(
            "end", explode(sequence(col("hour") + 1, col("hour") + window_hours))
        )
        .groupBy(time_bucket_start(col("end"), HOUR).alias("window_end"))
        .agg(
            F.sum("requests").alias("requests"),
            estimate_distinct_count("skus").alias("distinct_skus"),
        )
    )


def unknown_sku_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested SKUs that are missing from the catalog, with likely corrections."""
    shop = Shop(spark, data_dir)
    return suggest_sku_corrections(
        get_requests_with_sku(shop.api_calls), shop.product_entities
    )


def hot_lookup_skus_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Report each day's most requested SKUs, which are worth keeping in the cache."""
    return find_hot_skus(
        get_requests_with_sku(Shop(spark, data_dir).api_calls), min_share
    )


def cache_working_set_approx(
    spark: SparkSession, data_dir: str, lifetime: timedelta = CACHE_TTL
) -> DataFrame:
    """Estimate, for each hour, the number of distinct SKUs requested in the trailing TTL window."""
    return estimate_working_set_sizes(
        get_requests_with_sku(Shop(spark, data_dir).api_calls), lifetime
    )
