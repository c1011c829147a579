"""Sales metrics: revenue rollups, best sellers, ABC classes and order total quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_add,
    desc,
    grouping_id,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from shelfwright.functions.numbers import to_amount, sum_amount
from shelfwright.functions.text import coalesce_empty
from shelfwright.functions.times import month_start, week_start
from shelfwright.operators.groups import top_n_per_group
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    row_number,
    with_running_aggregates,
    total,
)
from shelfwright.plans.catalog.products import get_product_names
from shelfwright.plans.orders.terms import (
    SHIPPING,
    filter_items_with_demand,
    get_first_addresses,
    get_first_payments,
    filter_items_by_orders,
    rename_order_key,
    exclude_canceled_orders,
)
from shelfwright.runtime.scratch import checkpoint, checkpoint_to_parquet
from shelfwright.sources.shop import Shop

# A SKU qualifies for a class if higher-ranked SKUs make up less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Up to this limit, an amount with four decimals fits a double's 15 significant digits.
MAX_EXACT_DOUBLE_TOTAL = 10**11


def rollup_revenue(
    orders: DataFrame, payments: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Roll up totals by month, country and payment method; `depth` counts the grouped dimensions."""
    dimensions = ["order_month", "country", "payment_method"]
    measures = ["order_count", "revenue", "shipping_total"]
    base_totals = (
        rename_order_key(exclude_canceled_orders(orders))
        .join(get_first_payments(payments), "order_id", "left")
        .join(
            get_first_addresses(addresses, SHIPPING, ["country_id"]), "order_id", "left"
        )
        .groupBy(
            month_start("created_at"),
            coalesce_empty("country_id"),
            coalesce_empty("payment_method"),
        )
        .agg(
            count("*"),
            sum_amount("base_grand_total"),
            sum_amount("base_shipping_amount"),
        )
        .toDF(*dimensions, *measures)
    )
    # A rollup of empty input has no grand total. This row forces one and is dropped at other depths.
    placeholder_row = orders.sparkSession.sql("SELECT 0L AS order_count")
    return (
        base_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("order_count").alias("order_count"),
            sum_amount("revenue").alias("revenue"),
            sum_amount("shipping_total").alias("shipping_total"),
        )
        .filter((col("depth") == 0) | (col("order_count") > 0))
        .select("depth", *dimensions, *measures)
    )


def rank_best_sellers(orders: DataFrame, items: DataFrame, places: int) -> DataFrame:
    """Return each week's top SKUs by units, with their rank in the previous week.

    The previous rank counts the SKUs at or above that position, which avoids sorting a full week.
    """
    weekly_units = checkpoint(
        filter_items_by_orders(
            exclude_canceled_orders(orders), filter_items_with_demand(items)
        )
        .groupBy(week_start("created_at").alias("week_start"), "sku")
        .agg(sum_amount("qty_ordered").alias("units"))
    )
    top_skus = top_n_per_group(
        weekly_units, ["week_start"], [desc("units"), "sku"], places, "sales_rank"
    )
    previous_week = weekly_units.select(
        date_add("week_start", 7).alias("week_start"),
        "sku",
        struct(-col("units"), "sku").alias("standing"),
    )
    top_skus = checkpoint_to_parquet(
        top_skus.join(previous_week, ["week_start", "sku"], "left")
    )
    previous_sort_keys = previous_week.select(
        "week_start", col("standing").alias("rival")
    )
    previous_ranks = (
        lookup(previous_sort_keys, top_skus, "week_start", "inner")
        .filter(col("rival") <= col("standing"))
        .groupBy("week_start", "sku")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_skus.drop("standing").join(previous_ranks, ["week_start", "sku"], "left")


def classify_skus_by_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank SKUs by revenue and add their cumulative revenue and ABC class."""
    revenue = col("revenue")
    sku_revenue = (
        filter_items_by_orders(
            exclude_canceled_orders(orders), items.dropna(subset=["sku"])
        )
        .groupBy("sku")
        .agg(F.sum("base_row_total").alias("revenue"))
        .filter(revenue > 0)
    )
    ranked_skus = range_partition(sku_revenue, [], [desc("revenue"), "sku"])
    total_revenue = ranked_skus.agg(F.sum(revenue)).scalar()

    def is_preceding_share_below(percent: int) -> Column:
        # Spark reduces the scale of a product that might overflow, so leave room for the multiplier.
        decimal_type = "decimal(34,4)"
        preceding_revenue = col("cumulative_revenue") - revenue
        return (
            preceding_revenue.cast(decimal_type) * 100
            < total_revenue.cast(decimal_type) * percent
        )

    abc_class = (
        when(is_preceding_share_below(CLASS_A_PERCENT), "A")
        .when(is_preceding_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return with_running_aggregates(
        ranked_skus, [], revenue_rank=row_number(), cumulative_revenue=total(revenue)
    ).select(
        "sku",
        to_amount(revenue).alias("revenue"),
        "revenue_rank",
        to_amount("cumulative_revenue").alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def estimate_total_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of order totals per month and shipping service with mergeable sketches.

    Sketches store doubles, so the rare totals that lose precision are recovered with a lookup.
    """
    group_keys = ["order_month", "shipping"]
    totals = orders.dropna(subset=["base_grand_total"]).select(
        month_start("created_at").alias("order_month"),
        coalesce_empty("shipping_description").alias("shipping"),
        col("base_grand_total").alias("total"),
        col("base_grand_total").cast("double").alias("estimate"),
    )
    quantiles = percentile_approx("estimate", [*QUANTILES.values()], QUANTILE_ACCURACY)
    group_quantiles = totals.groupBy(*group_keys).agg(
        count("*").alias("order_count"), quantiles.alias("estimates")
    )
    large_totals = (
        totals.filter(
            ~col("total").between(-MAX_EXACT_DOUBLE_TOTAL, MAX_EXACT_DOUBLE_TOTAL)
        )
        .groupBy(*group_keys, "estimate")
        .agg(F.min("total").alias("total"))
    )
    estimates = group_quantiles.select(
        "*", posexplode("estimates").alias("place", "estimate")
    )
    decimal_total = coalesce("total", col("estimate").try_cast("decimal(20,4)"))
    return (
        lookup(estimates, large_totals, [*group_keys, "estimate"])
        .groupBy(*group_keys, "order_count")
        .agg(
            *[
                F.min(when(col("place") == i, decimal_total)).alias(name)
                for i, name in enumerate(QUANTILES)
            ]
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue and shipping by month, country and payment method, with subtotals."""
    shop = Shop(spark, data_dir)
    return rollup_revenue(shop.orders, shop.payments, shop.addresses)


def weekly_best_sellers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report each week's best-selling SKUs, with their names and previous week's rank."""
    shop = Shop(spark, data_dir)
    return (
        rank_best_sellers(shop.orders, shop.items, places)
        .join(get_product_names(shop.catalog), "sku", "left")
        .select("week_start", "sales_rank", "sku", "name", "units", "previous_rank")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKUs as A, B or C by cumulative revenue share, to guide inventory management."""
    shop = Shop(spark, data_dir)
    return classify_skus_by_revenue(shop.orders, shop.items)


def order_total_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order totals per month and shipping service."""
    return estimate_total_quantiles(Shop(spark, data_dir).orders)
