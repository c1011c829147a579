"""Leases: fixed-duration periods, each started by the first event outside an active lease."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    next_non_null,
    range_partition,
    with_running_aggregates,
)
from shelfwright.runtime.scratch import ScratchTables, checkpoint_to_parquet

MAX_COLLECTED_EVENTS = 50_000


def assign_leases(
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    duration: timedelta,
    max_collected_events: int = MAX_COLLECTED_EVENTS,
) -> DataFrame:
    """Add `opens_lease`, `opened_by` (an event id) and `lease_end`, per key in time and id order.

    An event at or after the end of the active lease starts the next one; other events don't extend
    it. Each lease depends on the previous one, so a key's events are collected into an array and
    scanned sequentially. A key with more than `max_collected_events` events is first reduced to its
    lease starts using joins, which leaves at most one event per `duration` interval. `events` is
    read several times.
    """

    def append_if_lease_start(acc: Column, event: Column) -> Column:
        in_active_lease = event["at"] < try_element_at(acc, lit(-1))["at"] + lit(
            duration
        )
        return when(in_active_lease, acc).otherwise(concat(acc, array(event)))

    event = struct(col(time_col).alias("at"), col(id_col).alias("id"))
    candidates = events.dropna(subset=[key]).select(key, event.alias("event"))
    hot_keys = checkpoint_to_parquet(
        candidates.groupBy(key).count().filter(col("count") > max_collected_events)
    )
    if not hot_keys.isEmpty():
        hot_key_starts = _find_lease_starts_by_doubling(
            lookup(candidates, hot_keys, key, "left_semi"), key, duration
        )
        candidates = lookup(candidates, hot_keys, key, "left_anti").union(
            hot_key_starts
        )

    empty_array = array().cast(
        f"array<{candidates.schema['event'].dataType.simpleString()}>"
    )
    lease_starts = aggregate(
        sort_array(collect_list("event")), empty_array, append_if_lease_start
    )
    active_lease_start = array_max(
        F.filter("_openers", lambda start: start["at"] <= col(time_col))
    )
    return (
        lookup(events, candidates.groupBy(key).agg(lease_starts.alias("_openers")), key)
        .withColumn("_opener", active_lease_start)
        .select(
            *events.columns,
            (col("_opener") == event).alias("opens_lease"),
            col("_opener.id").alias("opened_by"),
            (col("_opener.at") + lit(duration)).alias("lease_end"),
        )
    )


def _find_lease_starts_by_doubling(
    events: DataFrame, key: str, duration: timedelta
) -> DataFrame:
    """Return the events reachable from each key's first event via `_find_successors` edges.

    Uses pointer doubling: each iteration follows the edges from the known lease starts and then
    doubles the distance each edge covers, so the number of known starts doubles too.
    """
    source_cols = [key, "event"]
    with ScratchTables(events.sparkSession) as scratch:
        edges = scratch.write(_find_successors(events, key, duration))
        lease_starts = scratch.write(
            events.groupBy(key).agg(F.min("event").alias("event"))
        )
        while True:
            new_starts = scratch.write(
                edges.join(lease_starts, source_cols, "left_semi").select(key, "target")
            )
            if new_starts.isEmpty():
                return checkpoint_to_parquet(lease_starts)
            lease_starts = lease_starts.union(new_starts)
            two_hop_edges = lookup(
                edges, edges.toDF(key, "target", "further"), [key, "target"], "inner"
            )
            edges = scratch.write(
                two_hop_edges.select(*source_cols, col("further").alias("target"))
            )


def _find_successors(events: DataFrame, key: str, duration: timedelta) -> DataFrame:
    """Map the first `event` per key and time to the `target` that would start the next lease."""
    first_events = events.groupBy(key, "event.at").agg(F.min("event").alias("event"))
    timeline = first_events.withColumn("is_arrival", explode(lit([False, True])))
    sort_time = when(col("is_arrival"), col("at")).otherwise(col("at") + lit(duration))
    next_arrival = next_non_null(when(col("is_arrival"), col("event")))
    return (
        with_running_aggregates(
            range_partition(timeline, [key], [sort_time, "is_arrival"]),
            [key],
            target=next_arrival,
        )
        .filter(~col("is_arrival") & col("target").isNotNull())
        .select(key, "event", "target")
    )
