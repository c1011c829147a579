"""Pro rata allocation of a group's monetary amounts across its rows, without rounding drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, greatest, lit, when

from shelfwright.functions.numbers import MONEY_TYPE, round_to_cents, coalesce_zero
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    row_number,
    with_running_aggregates,
    total,
)

# Amounts and weights have four decimal places. An amount's 20 digits are processed seven at a time.
_AMOUNT_SCALE_FACTOR = 10**4
_DIGIT_GROUP_BASE = 10**7
_NUM_DIGIT_GROUPS = 3


def share_out(
    df: DataFrame, key: str, order_col: str, weight_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Replace the group-level amounts in `amount_cols` with each row's share, rounded to cents.

    Each input row repeats its group's amounts. Rounding is applied to the running total, so a
    group's shares sum to its rounded amount. Null and negative weights count as 0, and a group
    whose weights are all 0 is split equally. A null amount counts as 0. Groups may be of any size.
    `df` is read several times.
    """
    row_weight = greatest(coalesce_zero(weight_col), lit(0))
    group_totals = df.groupBy(key).agg(
        F.sum(row_weight).alias("_weight"), count("*").alias("_rows")
    )
    partitioned_df = range_partition(df, [key], [order_col])
    cumulative_df = with_running_aggregates(
        partitioned_df,
        [key],
        _weight_so_far=total(row_weight),
        _rows_so_far=row_number(),
    )

    def to_integer_weight(weight: Column, row_count: Column) -> Column:
        effective_weight = when(col("_weight") > 0, weight).otherwise(row_count)
        return (effective_weight.cast("decimal(30,4)") * _AMOUNT_SCALE_FACTOR).cast(
            "decimal(30,0)"
        )

    bounds = {
        "_before": to_integer_weight(
            col("_weight_so_far") - row_weight, col("_rows_so_far") - 1
        ),
        "_after": to_integer_weight(col("_weight_so_far"), col("_rows_so_far")),
        "_whole": to_integer_weight(col("_weight"), col("_rows")),
    }

    def allocate(amount_col: str) -> Column:
        weight_before, weight_after, total_weight = map(col, bounds)
        amount = coalesce_zero(amount_col)
        return (
            _prorate(amount, weight_after, total_weight)
            - _prorate(amount, weight_before, total_weight)
        ).cast(MONEY_TYPE)

    return (
        lookup(cumulative_df, group_totals, key, "inner")
        .withColumns(bounds)
        .withColumns({amount_col: allocate(amount_col) for amount_col in amount_cols})
        .select(df.columns)
    )


def _prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute `amount * weight / total_weight`, rounded to cents from the exact value.

    The weights must be integers with `weight <= total_weight`. The product may overflow a decimal's
    38-digit precision, and decimal division rounds its result, so this uses long division, carrying
    the remainder from each digit group to the next.
    """
    scaled_amount = (F.abs(amount) * _AMOUNT_SCALE_FACTOR).cast("decimal(20,0)")
    quotient = remainder = lit(0).cast("decimal(20,0)")
    for group_index in reversed(range(_NUM_DIGIT_GROUPS)):
        low_digits = scaled_amount % lit(
            str(_DIGIT_GROUP_BASE ** (group_index + 1))
        ).cast("decimal(22,0)")
        digit_group = call_function(
            "div", low_digits, lit(_DIGIT_GROUP_BASE**group_index)
        )
        dividend = remainder * _DIGIT_GROUP_BASE + digit_group * weight
        quotient = quotient * _DIGIT_GROUP_BASE + call_function(
            "div", dividend, total_weight
        )
        remainder = dividend % total_weight
    rounded = round_to_cents(quotient.cast("decimal(20,0)") / _AMOUNT_SCALE_FACTOR)
    return when(amount < 0, -rounded).otherwise(rounded)
