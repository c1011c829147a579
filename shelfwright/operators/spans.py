"""Range filters on time or id. Bounds are literals to enable Parquet predicate pushdown."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import batched, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    left,
    lit,
    sequence,
)

from shelfwright.functions.logic import any_of
from shelfwright.functions.times import timestamp_ntz_lit

MAX_IN_LIST_VALUES = 256
TARGET_SPAN_COUNT = 64

_MAX_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class Span:
    """The inclusive min/max range of a set of values. The span of an empty set matches nothing."""

    first: Column
    last: Column

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        bounds = df.agg(F.min(column), F.max(column)).first()
        return cls(*(_typed_literal(value, df, column) for value in bounds))

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> "Span":
        return Span(self.first - lit(before), self.last + lit(after))

    def holds(self, column: str) -> Column:
        """Return whether the column's value is within the span, bounds included."""
        return self.overlaps(column, column)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Return whether a row's interval overlaps the span, bounds included."""
        return (col(end_col) >= self.first) & (col(start_col) <= self.last)


def build_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching at least the `column` values in `df`, for a table sorted by `column`.

    A few distinct values become equality predicates, so the scan reads only their pages. Many
    values become one range predicate per cluster, so that one old key among new ones doesn't force
    a scan of everything in between.
    """
    distinct_values = df.select(column).dropna().distinct().take(MAX_IN_LIST_VALUES + 1)
    if len(distinct_values) > MAX_IN_LIST_VALUES:
        predicates = [span.holds(column) for span in _get_prefix_spans(df, column)]
    else:
        predicates = [
            col(column) == _typed_literal(value, df, column)
            for (value,) in distinct_values
        ]
    # Parquet would prune pages by an IN list's min/max only. Pairwise ORs keep the tree shallow.
    predicates.append(lit(False))
    while len(predicates) > 1:
        predicates = [any_of(pair) for pair in batched(predicates, 2)]
    return predicates[0]


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split rows into batches that cover equal-length time ranges, oldest first."""
    if num_batches <= 1:
        return [df]
    span = Span.of(df, time_col)
    step = (span.last - span.first) / num_batches
    after_cutoffs = [
        col(time_col) > span.first + step * i for i in range(1, num_batches)
    ]
    bounds = pairwise([lit(True), *after_cutoffs, lit(False)])
    return [df.filter(after_start & ~after_end) for after_start, after_end in bounds]


def _get_prefix_spans(df: DataFrame, column: str) -> list[Span]:
    """Return one span per value prefix, using the longest prefix that yields few enough spans."""
    values_df = df.select(col(column).alias("value")).dropna()
    value_str = col("value").cast("string")
    exploded_df = values_df.withColumn(
        "length", explode(sequence(lit(0), lit(_MAX_PREFIX_LENGTH)))
    )
    prefix_counts = (
        exploded_df.groupBy("length")
        .agg(approx_count_distinct(left(value_str, "length")))
        .collect()
    )
    prefix_length = max(
        length for length, count in prefix_counts if count <= TARGET_SPAN_COUNT
    )
    bounds_df = values_df.groupBy(left(value_str, lit(prefix_length))).agg(
        F.min("value"), F.max("value")
    )
    bounds = sorted(row[1:] for row in bounds_df.take(MAX_IN_LIST_VALUES + 1))
    if len(bounds) > MAX_IN_LIST_VALUES:
        return [Span.of(df, column)]
    return [
        Span(*(_typed_literal(value, df, column) for value in min_max))
        for min_max in bounds
    ]


def _typed_literal(
    value: datetime | int | str | None, df: DataFrame, column: str
) -> Column:
    literal = timestamp_ntz_lit(value) if isinstance(value, datetime) else lit(value)
    return literal.cast(df.schema[column].dataType)
