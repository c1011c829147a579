"""Weekly demand forecasting per SKU using exponential smoothing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    least,
    lit,
    ln,
    posexplode,
    when,
)

from shelfwright.functions.numbers import sum_amount, coalesce_zero
from shelfwright.functions.times import day, week_start
from shelfwright.operators.joins import lookup
from shelfwright.plans.orders.terms import filter_items_with_demand
from shelfwright.runtime.scratch import checkpoint
from shelfwright.sources.shop import Shop

DEFAULT_FIRST_WEEK = date(2024, 6, 3)
# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95)
# Order lines above this multiple of the SKU's typical quantity are treated as one-off bulk orders.
BULK_FACTOR = 10


def compute_weekly_demand(
    items: DataFrame, first_week: date, weeks: int, bulk_factor: float
) -> DataFrame:
    """Aggregate `units` and `usual_units` by `sku` and `week` offset from `first_week`.

    Only SKUs sold before `first_week` are included. `usual_units` caps bulk order quantities, since
    the excess is not predictive of future demand.
    """
    quantity = col("qty_ordered")
    line_count = col("lines")
    week = col("week")
    week_offset = (datediff(week_start("created_at"), day(first_week)) / 7).cast("int")
    sales = (
        filter_items_with_demand(items)
        .groupBy("sku", week_offset.alias("week"), quantity)
        .agg(count("*").alias("lines"))
        .filter(week < weeks)
    )
    past_line_count = when(week < 0, line_count)
    geometric_mean = exp(F.sum(past_line_count * ln(quantity)) / F.sum(past_line_count))
    typical_quantities = (
        sales.groupBy("sku").agg(geometric_mean.alias("typical")).dropna()
    )
    capped_units = line_count * least(
        quantity.cast("double"), bulk_factor * col("typical")
    )
    return (
        lookup(sales, typical_quantities, "sku", "inner")
        .groupBy("sku", "week")
        .agg(
            F.sum(line_count * quantity).alias("units"),
            F.sum(capped_units).alias("usual_units"),
        )
    )


def level(decay: float, start_week: int, end_week: int) -> Column:
    """Aggregate `usual_units` into an exponentially weighted mean over `[start_week, end_week)`."""
    lag = end_week - 1 - col("week")
    total_weight = (1 - decay ** max(end_week - start_week, 1)) / (1 - decay)
    weighted_units = when(lag >= 0, col("usual_units") * F.pow(lit(decay), lag))
    return coalesce_zero(F.sum(weighted_units)) / total_weight


def units_in(week: int) -> Column:
    """Return an aggregate expression for a SKU's demand in the given week."""
    return sum_amount(when(col("week") == week, col("units")))


def select_best_decay(
    history: DataFrame, start_week: int, weeks: int, decays: Sequence[float]
) -> float:
    """Return the decay with the lowest absolute error when backtested on the last `weeks` weeks."""
    backtest = history.groupBy("sku").agg(
        array(*[level(decay, start_week, -weeks) for decay in decays]).alias("levels"),
        array(*[units_in(week).cast("double") for week in range(-weeks, 0)]).alias(
            "actuals"
        ),
    )
    abs_errors = [F.abs(col("levels")[i] - col("actual")) for i in range(len(decays))]
    total_errors = (
        backtest.select("levels", explode("actuals").alias("actual"))
        .agg(*[sum_amount(error.cast("decimal(28,4)")) for error in abs_errors])
        .first()
    )
    return min(zip(total_errors, decays))[1]


def forecast_demand(
    items: DataFrame, first_week: date, weeks: int, bulk_factor: float = BULK_FACTOR
) -> DataFrame:
    """Forecast weekly demand per SKU from the history before `first_week`, alongside actuals."""
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on a Monday, which {first_week} is not")
    demand = checkpoint(compute_weekly_demand(items, first_week, weeks, bulk_factor))
    history = demand.filter(col("week") < 0)
    (history_start_week,) = history.agg(coalesce_zero(F.min("week"))).first()
    decay = select_best_decay(history, history_start_week, weeks, DECAYS)
    return (
        demand.groupBy("sku")
        .agg(
            array(*map(units_in, range(weeks))).alias("actuals"),
            F.round(level(decay, history_start_week, 0), 6).alias("forecast_units"),
        )
        .select(
            "sku", posexplode("actuals").alias("week", "actual_units"), "forecast_units"
        )
        .withColumn("week", date_add(day(first_week), col("week") * 7))
        .withColumnRenamed("week", "week_start")
    )


def sku_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = DEFAULT_FIRST_WEEK,
    weeks: int = 4,
    bulk_factor: float = BULK_FACTOR,
) -> DataFrame:
    """Forecast each SKU's weekly demand for inventory planning.

    Order lines are capped at `bulk_factor` times the SKU's typical quantity; `inf` disables the cap.
    """
    return forecast_demand(Shop(spark, data_dir).items, first_week, weeks, bulk_factor)
