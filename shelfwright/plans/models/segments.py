"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    stddev_pop,
    to_date,
)

from shelfwright.functions.numbers import sum_amount, log1p_clipped
from shelfwright.functions.times import DEFAULT_AS_OF, day, timestamp_ntz_lit
from shelfwright.plans.orders.terms import exclude_canceled_orders
from shelfwright.runtime.scratch import checkpoint
from shelfwright.sources.shop import Shop

RFM_COLUMNS = ("recency_days", "order_count", "spend")
SEED = 7


def compute_rfm_metrics(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute `RFM_COLUMNS` per registered customer from non-canceled orders before `as_of`."""
    return (
        exclude_canceled_orders(orders)
        .filter(
            col("customer_id").isNotNull()
            & (col("created_at") < timestamp_ntz_lit(as_of))
        )
        .groupBy("customer_id")
        .agg(
            datediff(day(as_of.date()), to_date(F.max("created_at"))).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            sum_amount("base_grand_total").alias("spend"),
        )
    )


def segment(rfm_metrics: DataFrame, num_segments: int) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 in ascending order of spend.

    Features are log-transformed and standardized so that they carry equal weight.
    """
    rfm_metrics = checkpoint(rfm_metrics)
    log_features = [log1p_clipped(column) for column in RFM_COLUMNS]
    customer_count, *feature_stats = rfm_metrics.agg(
        count("*"),
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    if customer_count < 2:
        return rfm_metrics.withColumn("segment", lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    training = rfm_metrics.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=SEED, maxIter=30, tol=0.01).fit(training)
    centroid_spends = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(training).select(
        *rfm_metrics.columns, segment_id.cast("int").alias("segment")
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Segment registered customers by recency, frequency and spend."""
    return segment(compute_rfm_metrics(Shop(spark, data_dir).orders, as_of), segments)
