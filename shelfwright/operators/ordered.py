"""Running totals, ranks and lag/lead values over groups of any size.

A window function processes each group in a single task, or the whole table if it has no partition
key. Instead, `range_partition` splits the sorted rows into similarly sized range partitions
(slices), which may split a group. `with_running_aggregates` then evaluates the window within each
slice and merges in the carry-over from the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfwright.functions.numbers import coalesce_zero
from shelfwright.runtime.scratch import checkpoint

_SLICE = "_slice"
_POSITION = "_position"
_MAY_BE_SPLIT = "_may_be_split"
_UNPLACED = "_unplaced"
# `monotonically_increasing_id` uses this many low bits for the row number, below the partition id.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered group.

    `fold(value, position)` aggregates a range of rows, and `merge(far, near)` combines the partial
    results of two adjacent ranges, where `near` is closer to the current row. Either may be null.
    """

    value: Column
    fold: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    backwards: bool = False


def total(value: Column) -> RunningAggregate:
    """Return the running sum up to and including the current row, treating nulls as 0."""
    return RunningAggregate(
        value,
        lambda v, _: F.sum(v),
        lambda far, near: coalesce_zero(far) + coalesce_zero(near),
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return total(lit(1))


def lowest(value: Column) -> RunningAggregate:
    """Return the running minimum up to and including the current row."""
    return RunningAggregate(value, lambda v, _: F.min(v), least)


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        value,
        lambda v, position: max_by(v, when(v.isNotNull(), position)),
        lambda far, near: coalesce(near, far),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(latest(value), includes_own_row=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return replace(previous_non_null(value), backwards=True)


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows for `with_running_aggregates`.

    Rows may be filtered and columns added between the two calls. `order_by` should be unique within
    a group, since tied rows stay in one slice. The range bounds are sampled, so the result is
    checkpointed: all readers must see the same slices.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_cols = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(sorted_df.withColumns(position_cols))

    # A group can only be split if it starts a slice after the first. Collect one row per slice.
    hashed_df = partitioned_df.withColumn("_group", xxhash64(lit(0), *keys))
    is_first_in_slice = col(_POSITION) == shiftleft(
        col(_SLICE).cast("long"), _ROW_NUMBER_BITS
    )
    boundary_rows = hashed_df.filter(is_first_in_slice & (col(_SLICE) > 0))
    first_group_by_slice = dict(boundary_rows.select(_SLICE, "_group").collect())
    in_list_sql = ", ".join(map(str, set(first_group_by_slice.values())))
    return hashed_df.select(
        *partitioned_df.columns,
        expr(f"_group IN ({in_list_sql})" if in_list_sql else "false").alias(
            _MAY_BE_SPLIT
        ),
        lit(True).alias(
            _UNPLACED, metadata={"slices": max(first_group_by_slice, default=0) + 1}
        ),
    )


def with_running_aggregates(
    partitioned_df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate to the output of `range_partition` for the same keys."""
    slice_aggregates = {
        f"_near_{name}": _aggregate_over_window(
            agg, agg.value, [*keys, _SLICE], _POSITION, agg.includes_own_row
        )
        for name, agg in aggregates.items()
    }
    carry_over_df = _compute_carry_over(partitioned_df, keys, aggregates)
    join_condition = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in [*keys, _SLICE]
    ]
    merged_aggregates = {
        name: agg.merge(col(f"_far_{name}"), col(f"_near_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        _repartition_by_slice(partitioned_df)
        .withColumns(slice_aggregates)
        .join(broadcast(carry_over_df), join_condition, "left")
        .withColumns(merged_aggregates)
        .drop(*slice_aggregates, *carry_over_df.columns)
    )


def _repartition_by_slice(partitioned_df: DataFrame) -> DataFrame:
    """Repartition by slice id, unless an earlier `with_running_aggregates` call already has.

    Hash partitioning would put several slices in the same partition.
    """
    if _UNPLACED not in partitioned_df.columns:
        return partitioned_df
    num_slices = partitioned_df.schema[_UNPLACED].metadata["slices"]
    return partitioned_df.drop(_UNPLACED).repartitionById(num_slices, _SLICE)


def _compute_carry_over(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice of a split group, compute the aggregates carried over from its other slices.

    Only a slice's first and last group can be split, so there are at most two rows per slice.
    """
    agg_exprs = [
        agg.fold(agg.value, _sort_key(agg, _POSITION)).alias(f"_{name}")
        for name, agg in aggregates.items()
    ]
    partials_df = (
        partitioned_df.filter(col(_MAY_BE_SPLIT)).groupBy(*keys, _SLICE).agg(*agg_exprs)
    )
    return (
        partials_df.select(
            *[col(name).alias(f"_of_{name}") for name in [*keys, _SLICE]],
            *[
                _aggregate_over_window(
                    agg, col(f"_{name}"), keys, _SLICE, own_row=False
                ).alias(f"_far_{name}")
                for name, agg in aggregates.items()
            ],
            count("*").over(Window.partitionBy(*keys)).alias("_parts"),
        )
        .filter(col("_parts") > 1)
        .drop("_parts")
    )


def _sort_key(aggregate: RunningAggregate, position_col: str) -> Column:
    return -col(position_col) if aggregate.backwards else col(position_col)


def _aggregate_over_window(
    aggregate: RunningAggregate,
    value: Column,
    keys: Sequence[str],
    position_col: str,
    own_row: bool,
) -> Column:
    sort_key = _sort_key(aggregate, position_col)
    window = Window.partitionBy(*keys).orderBy(sort_key)
    return aggregate.fold(value, sort_key).over(
        window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    )
