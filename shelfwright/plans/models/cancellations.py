"""Order cancellation risk prediction using logistic regression on checkout features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfwright.functions.numbers import log1p_clipped
from shelfwright.functions.times import DEFAULT_TRAINING_END, timestamp_ntz_lit
from shelfwright.plans.models.checkout import with_checkout_features
from shelfwright.plans.orders.terms import CANCELED, FINISHED_STATES
from shelfwright.runtime.scratch import checkpoint, new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import VersionedOutput

FEATURES = [
    "payment_method",
    "address_match",
    "shipping_description",
    "is_guest",
    "is_edit",
    "is_discounted",
    "log_total",
]
# Features are hashed into this many buckets, so the model's size doesn't depend on the data.
NUM_HASH_FEATURES = 2**12


def build_order_features(
    orders: DataFrame, payments: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build each order's `FEATURES` and its `canceled` label (null for unfinished orders)."""
    state = col("state")
    enriched_orders = with_checkout_features(orders, payments, addresses).withColumns(
        {
            "canceled": when(state.isin(*FINISHED_STATES), state == CANCELED),
            "is_guest": col("customer_id").isNull(),
            "is_edit": col("relation_parent_id").isNotNull(),
            "is_discounted": col("base_discount_amount") < 0,
            "log_total": F.round(log1p_clipped("base_grand_total"), 1),
        }
    )
    return enriched_orders.select("order_id", "canceled", *FEATURES)


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit the model on finished orders.

    Orders with identical features and label are aggregated into one weighted example, so optimizer
    iterations stay cheap regardless of order volume. One example with null features is added per
    class, which keeps the fit defined when a class is missing or the training set is empty.
    """
    examples = (
        features.dropna(subset=["canceled"])
        .groupBy(*FEATURES, col("canceled").cast("double").alias("label"))
        .agg(count("*").alias("orders"))
    )
    prior = features.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior (label, orders)"
    )
    examples = checkpoint(examples.unionByName(prior, allowMissingColumns=True))
    estimator = LogisticRegression(
        weightCol="orders", regParam=0.001, maxIter=50, tol=1e-5
    )
    return estimator.fit(_hash_features(examples))


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Predict each order's cancellation probability as `risk`."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(_hash_features(features)).select(
        "order_id", "canceled", risk.alias("risk")
    )


def _hash_features(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=FEATURES, outputCol="features"
    )
    return hasher.transform(features)


def _get_model_output(spark: SparkSession, output_dir: str) -> VersionedOutput:
    return VersionedOutput(spark, f"{output_dir}/cancel_risk_model")


def score_new_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    since: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Score recent orders using the latest model saved by `order_cancel_risk`."""
    shop = Shop(spark, data_dir)
    model = LogisticRegressionModel.load(
        _get_model_output(spark, output_dir).current_path()
    )
    new_orders = shop.orders.filter(col("created_at") >= timestamp_ntz_lit(since))
    return score(model, build_order_features(new_orders, shop.payments, shop.addresses))


def order_cancel_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train and save a cancellation model on orders before `training_end`, and score later ones."""
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    training_orders = shop.orders.filter(
        col("created_at") < timestamp_ntz_lit(training_end)
    )
    model = train(build_order_features(training_orders, shop.payments, shop.addresses))
    _get_model_output(spark, output_dir).publish(model.save)
    return score_new_orders(spark, data_dir, output_dir, since=training_end)
