"""Compare order-dependent operators against Python loops, with a hot key spanning partitions."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfwright.operators import ordered
from shelfwright.operators.joins import as_of_join
from shelfwright.operators.leases import assign_leases
from shelfwright.operators.sessions import merge_sessions
from shelfwright.operators.spans import split_by_time
from tests.support.frames import create_df, collect_sorted_tuples

KEYS = ["hot"] * 7 + ["a", "z", None]
START_TIME = datetime(2024, 3, 10)


def generate_events(seed: int, count: int, minutes: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            event_id,
            rng.choice(KEYS),
            START_TIME + timedelta(minutes=rng.randrange(minutes)),
        )
        for event_id in range(count)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "", row[2], row[0]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[1])]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_partitions(spark, keys):
    rng = Random(1)
    rows = [
        (*event, rng.choice([None, None, -3, 1, 2]))
        for event in generate_events(1, 200, 40)
    ]
    expected = []
    for group in (
        group_by_key(rows) if keys else [sorted(rows, key=lambda row: (row[2], row[0]))]
    ):
        for i, (event_id, *_) in enumerate(group):
            preceding, cumulative, following = (
                [row[3] for row in frame if row[3] is not None]
                for frame in (group[:i], group[: i + 1], group[i + 1 :])
            )
            neighbours = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            running_values = (i + 1, sum(cumulative), min(cumulative, default=None))
            expected.append((event_id, *running_values, *neighbours))

    value = col("value")
    aggregates = {
        "place": ordered.row_number(),
        "total": ordered.total(value),
        "lowest": ordered.lowest(value),
        "before": ordered.previous_non_null(value),
        "after": ordered.next_non_null(value),
    }
    partitioned_df = ordered.range_partition(
        create_df(spark, rows, "id key at value"), keys, ["at", "id"]
    )
    assert (
        partitioned_df.filter("key = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        == 3
    )
    assert collect_sorted_tuples(
        ordered.with_running_aggregates(partitioned_df, keys, **aggregates),
        "id",
        *aggregates,
    ) == sorted(expected)


def test_single_group_is_balanced_across_partitions(spark):
    partitioned_df = ordered.range_partition(
        spark.range(30_000).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    numbered_df = ordered.with_running_aggregates(
        partitioned_df, ["key"], place=ordered.row_number()
    )
    numbered_df = ordered.with_running_aggregates(
        numbered_df, ["key"], total=ordered.total(col("place"))
    )
    by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy("task")
    sizes = [
        size
        for _, size, _ in collect_sorted_tuples(
            by_partition.agg(F.count("*"), F.max("total"))
        )
    ]
    assert len(sizes) == 3 and max(sizes) < 13_000


def test_as_of_join_finds_the_latest_fact_at_or_before_each_probe(spark):
    probes = generate_events(2, 150, 30)
    facts = generate_events(3, 40, 30)

    def get_latest_fact_id(key, ts):
        candidates = [
            (fact_ts, fact_id)
            for fact_id, fact_key, fact_ts in facts
            if key and fact_key == key and fact_ts <= ts
        ]
        return max(candidates)[1] if candidates else None

    input_dfs = [create_df(spark, rows, "id key at") for rows in (probes, facts)]
    joined_df = as_of_join(
        *input_dfs, key="key", time="at", tie_break="id", into="fact"
    )
    assert collect_sorted_tuples(joined_df, "id", "fact.id") == [
        (probe_id, get_latest_fact_id(key, ts)) for probe_id, key, ts in probes
    ]


@pytest.mark.parametrize(
    ("count", "minutes", "max_listed"),
    [(70, 60, 2), (70, 60, 256), (2_000, 1_500, 500)],
)
def test_leases_are_exact_for_cold_and_hot_keys(spark, count, minutes, max_listed):
    duration = timedelta(minutes=10)
    rows = [event for event in generate_events(4, count, minutes) if event[1]]
    expected = []
    for group in group_by_key(rows):
        lease_end = datetime.min
        for event_id, _, ts in group:
            opens_lease = ts >= lease_end
            lease_end = ts + duration if opens_lease else lease_end
            expected.append((event_id, opens_lease, lease_end))
    requests_df = create_df(spark, rows, "id key at")
    leases_df = assign_leases(requests_df, "key", "at", "id", duration, max_listed)
    assert collect_sorted_tuples(leases_df, "id", "opens_lease", "lease_end") == sorted(
        expected
    )


def test_inactivity_equal_to_gap_starts_new_session(spark):
    def make_span(start_minute, end_minute, count):
        return (
            "k",
            START_TIME + timedelta(minutes=start_minute),
            START_TIME + timedelta(minutes=end_minute),
            count,
        )

    spans = [
        make_span(0, 100, 9),
        make_span(35, 35, 1),
        make_span(129, 129, 1),
        make_span(159, 159, 1),
    ]
    gap = timedelta(minutes=30)
    merged_df = merge_sessions(
        create_df(spark, spans, "key start end count"), "key", "start", "end", gap
    )
    assert collect_sorted_tuples(merged_df) == [
        make_span(0, 129, 11),
        make_span(159, 159, 1),
    ]


def test_split_by_time_keeps_each_row_exactly_once(spark):
    rows = generate_events(5, 50, 7)
    splits = [
        collect_sorted_tuples(split_df)
        for split_df in split_by_time(create_df(spark, rows, "id key at"), "at", 3)
    ]
    assert len(splits) == 3 and all(splits)
    assert sorted(row for split in splits for row in split) == rows
