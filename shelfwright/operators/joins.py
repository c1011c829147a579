"""Skew-tolerant joins for large tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfwright.operators.ordered import (
    range_partition,
    latest,
    with_running_aggregates,
)
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import checkpoint_to_parquet

MAX_BROADCAST_KEYS = 100_000
MAX_FAN_OUT = 256


def broadcast_if_small(keys_df: DataFrame, max_key_count: int) -> DataFrame:
    """Add a broadcast hint if `max_key_count`, an upper bound on the row count, is small enough."""
    return broadcast(keys_df) if max_key_count <= MAX_BROADCAST_KEYS else keys_df


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of `df`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregation on the join key, upstream or downstream,
    prevents that and leaves the hot key in one task. Null-safe equality uses its own partitioning
    expressions, so the join shares its shuffle with no other step. Null keys still never match,
    and a small `lookup_df` is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    lookup_df = lookup_df.dropna(subset=join_keys).withColumnsRenamed(key_aliases)
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, key: str, fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Inner-join on a key that may have many rows on both sides, salting hot keys.

    Spark splits a join by input size, so a key with a small input and a huge output would stay in
    one task. Keys with more than `fan_out` rows in `right_df` are salted into buckets of about that
    size, and the matching rows of `left_df` are replicated to each bucket. This limits each row's
    fan-out to the bucket size. `right_df` is read several times.
    """
    salt_counts = right_df.groupBy(key).agg(ceil(count("*") / fan_out).alias("_slices"))
    hot_keys = salt_counts.filter(col("_slices") > 1)
    if hot_keys.isEmpty():
        return lookup(left_df, right_df, key, "inner")
    right_df = checkpoint_to_parquet(
        right_df.withColumn("_number", monotonically_increasing_id())
    )
    num_salts = coalesce("_slices", lit(1))
    right_df = lookup(right_df, hot_keys, key).withColumn(
        "_slice", pmod(xxhash64("_number"), num_salts)
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    left_df = (
        lookup(left_df, hot_keys, key)
        .withColumn("_slice", exploded_salts)
        .drop("_slices")
    )
    right_df = right_df.drop("_number", "_slices")
    return lookup(
        repartition_without_coalescing(left_df), right_df, [key, "_slice"], "inner"
    ).drop("_slice")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time: str,
    tie_break: str,
    into: str,
) -> DataFrame:
    """Add to each left row, as the struct `into`, its key's latest right row at or before its time.

    Both sides must have the columns `key`, `time` and `tie_break`. Among right rows with equal
    times, the greatest `tie_break` wins. The sides are unioned and sorted instead of joined, so the
    cost per key is the sum of their row counts rather than the product.
    """
    right_struct = struct(*[column for column in right_df.columns if column != key])
    timeline = right_df.dropna(subset=[key]).select(
        key, time, tie_break, right_struct.alias("_fact")
    )
    timeline = timeline.unionByName(left_df, allowMissingColumns=True)
    is_left_row = col("_fact").isNull()
    partitioned_df = range_partition(timeline, [key], [time, is_left_row, tie_break])
    matched_df = with_running_aggregates(
        partitioned_df, [key], **{into: latest(col("_fact"))}
    )
    return matched_df.filter(is_left_row).select(*left_df.columns, into)
