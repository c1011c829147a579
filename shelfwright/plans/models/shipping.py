"""Linear model of shipping charges per service: a base fee plus a rate per unit of weight."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from shelfwright.functions.numbers import coalesce_zero
from shelfwright.functions.times import DEFAULT_TRAINING_END, timestamp_ntz_lit
from shelfwright.operators.joins import lookup
from shelfwright.runtime.scratch import checkpoint_to_parquet
from shelfwright.sources.shop import Shop

REFIT_ITERATIONS = 3
# Residuals within this tolerance get full weight; larger ones are weighted inversely to their size.
TOLERANCE = 0.25


def select_shipments(orders: DataFrame) -> DataFrame:
    """Select each order's `service`, `weight` and `charged` amount, dropping rows with nulls."""
    return orders.select(
        col("entity_id").alias("order_id"),
        col("shipping_description").alias("service"),
        col("weight").cast("double"),
        col("base_shipping_amount").alias("charged"),
        "created_at",
    ).dropna()


def fit_weighted_tariff(sample_weight: Column) -> Column:
    """Build an aggregate that fits `fee` and `rate` by weighted least squares.

    The rate is 0 if all parcels weigh the same.
    """
    weight = col("weight")
    charged = col("charged").cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(sample_weight * value) / F.sum(sample_weight)

    variance = weighted_mean(weight * weight) - weighted_mean(weight) ** 2
    covariance = weighted_mean(weight * charged) - weighted_mean(
        weight
    ) * weighted_mean(charged)
    rate = when(
        variance > 1e-9 * weighted_mean(weight * weight), covariance / variance
    ).otherwise(0.0)
    return struct(
        (weighted_mean(charged) - rate * weighted_mean(weight)).alias("fee"),
        rate.alias("rate"),
    )


def apply_tariff(tariff: Column) -> Column:
    """Compute the charge for the row's weight, clipped at 0. A null tariff yields 0."""
    return greatest(
        coalesce_zero(tariff["fee"] + tariff["rate"] * col("weight")), lit(0.0)
    )


def fit_tariffs(training: DataFrame) -> DataFrame:
    """Fit a `tariff` per service using iteratively reweighted least squares.

    The training orders include the incorrect charges that the model is meant to detect.
    Down-weighting outliers on each refit approximates a least absolute deviations fit.
    """
    tariffs = training.groupBy("service").agg(
        fit_weighted_tariff(_initial_sample_weight()).alias("tariff")
    )
    abs_residual = F.abs(col("charged") - apply_tariff(col("tariff")))
    reweighted_fit = fit_weighted_tariff(
        1 / greatest(abs_residual, lit(TOLERANCE))
    ).alias("tariff")
    for _ in range(REFIT_ITERATIONS):
        tariffs = (
            lookup(training, checkpoint_to_parquet(tariffs), "service")
            .groupBy("service")
            .agg(reweighted_fit)
        )
    return tariffs


def _initial_sample_weight() -> Column:
    """Down-weight heavy parcels so that a few of them can't dominate the initial fit."""
    return 1 / (1 + F.abs("weight"))


def predict_charges(training: DataFrame, shipments: DataFrame) -> DataFrame:
    """Predict `expected_charge`, using a global tariff for services unseen in training."""
    global_tariff = training.agg(fit_weighted_tariff(_initial_sample_weight())).scalar()
    expected_charge = F.round(apply_tariff(coalesce("tariff", global_tariff)), 6)
    return lookup(shipments, fit_tariffs(training), "service").select(
        "order_id", "charged", expected_charge.alias("expected_charge")
    )


def shipping_charge_model(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Return actual and expected shipping charges for orders placed at or after `training_end`."""
    shipments = select_shipments(Shop(spark, data_dir).orders)
    is_training = col("created_at") < timestamp_ntz_lit(training_end)
    return predict_charges(
        shipments.filter(is_training), shipments.filter(~is_training)
    )
