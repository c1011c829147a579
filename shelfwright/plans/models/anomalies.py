"""Order anomaly detection using a histogram-based outlier score (Goldstein and Dengel, 2012).

Each order feature is binned. The score sums the surprisal, in bits, of the order's bins relative to
each feature's most frequent bin, so it can be broken down by feature.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    hour,
    isnotnull,
    lit,
    log2,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from shelfwright.functions.numbers import coalesce_zero
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    row_number,
    with_running_aggregates,
)
from shelfwright.plans.models.checkout import with_checkout_features
from shelfwright.plans.orders.terms import buyer
from shelfwright.runtime.scratch import checkpoint, checkpoint_to_parquet
from shelfwright.sources.shop import Shop

# Bins at least 2 ** 5 times rarer than the most frequent bin are listed in an order's reasons.
MIN_SURPRISAL_BITS = 5


def bucket_by_power_of_two(value: Column | str) -> Column:
    """Round a number down to a power of two and return a bucket label such as `64+`."""
    numeric_value = call_function("double", value)
    lower_bound = F.pow(lit(2), floor(log2(numeric_value) + 1e-9)).try_cast("long")
    return (
        when(numeric_value < 0, "negative")
        .when(numeric_value == 0, "0")
        .when(numeric_value < 1, "under 1")
        .otherwise(concat(lower_bound, lit("+")))
    )


def build_categorical_features(
    orders: DataFrame, items: DataFrame, payments: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build one string column per feature, holding the bin label for each `order_id`.

    Inapplicable features are null, so an order with no lines is penalized only once.
    """

    def coalesce_unknown(value: Column | str) -> Column:
        return coalesce(value, lit("unknown"))

    line_stats = items.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.max("qty_ordered").alias("largest_quantity"),
        F.sum("base_row_total").alias("goods"),
    )
    orders = orders.select("*", buyer(), to_date("created_at").alias("date"))
    daily_counts = orders.groupBy("buyer", "date").agg(
        count("*").alias("orders_that_day")
    )
    enriched_orders = with_checkout_features(
        lookup(orders, daily_counts, ["buyer", "date"]), payments, addresses
    )
    amount_cols = [
        "goods",
        "base_shipping_amount",
        "base_tax_amount",
        "base_discount_amount",
    ]
    residual = F.abs(
        col("base_grand_total") - sum(coalesce_zero(name) for name in amount_cols)
    )
    discount_percent = try_divide(
        -100 * col("base_discount_amount").cast("double"), "goods"
    )
    feature_exprs = {
        "total": coalesce_unknown(bucket_by_power_of_two("base_grand_total")),
        "unexplained_amount": when(
            isnotnull("lines"), bucket_by_power_of_two(floor(residual))
        ),
        "discount_percent": bucket_by_power_of_two(coalesce_zero(discount_percent)),
        "lines": bucket_by_power_of_two(coalesce_zero("lines")),
        "largest_quantity": bucket_by_power_of_two("largest_quantity"),
        "payment_method": coalesce_unknown("payment_method"),
        "addresses": coalesce_unknown("address_match"),
        "destination": col("destination"),
        "hour": hour("created_at").cast("string"),
        "buyer_orders_that_day": bucket_by_power_of_two(
            coalesce("orders_that_day", lit(1))
        ),
    }
    feature_cols = [expr.alias(name) for name, expr in feature_exprs.items()]
    return enriched_orders.join(line_stats, "order_id", "left").select(
        "order_id", *feature_cols
    )


def rank_by_anomaly_score(features: DataFrame) -> DataFrame:
    """Return each order's `score`, 1-based `anomaly_rank` and rare bins as `reasons`."""
    order_bins = (
        checkpoint(features).unpivot("order_id", None, "trait", "class").dropna()
    )
    bin_counts = order_bins.groupBy("trait", "class").agg(count("*").alias("orders"))
    max_counts = bin_counts.groupBy("trait").agg(F.max("orders").alias("usual"))
    surprisal = log2(col("usual") / col("orders")).cast("decimal(6,4)")
    bin_scores = checkpoint_to_parquet(
        lookup(bin_counts, max_counts, "trait").withColumn("bits", surprisal)
    )
    reason = struct(-col("bits"), concat_ws(": ", "trait", "class").alias("text"))
    reasons = collect_list(when(col("bits") >= MIN_SURPRISAL_BITS, reason))
    scores = (
        lookup(order_bins, bin_scores, ["trait", "class"])
        .groupBy("order_id")
        .agg(
            F.sum("bits").cast("double").alias("score"),
            sort_array(reasons)["text"].alias("reasons"),
        )
    )
    sorted_scores = range_partition(scores, [], [desc("score"), "order_id"])
    ranked = with_running_aggregates(sorted_scores, [], anomaly_rank=row_number())
    return ranked.select("order_id", "score", "anomaly_rank", "reasons")


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by anomaly score, with reasons, for review before picking."""
    shop = Shop(spark, data_dir)
    return rank_by_anomaly_score(
        build_categorical_features(
            shop.orders, shop.items, shop.payments, shop.addresses
        )
    )
