"""Sessionization: group each key's activity into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from shelfwright.functions.times import time_bucket_index


def merge_sessions(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that are less than `gap` apart, summing all other columns.

    An interval is a single event or a previously computed session. Intervals that start in the same
    `gap`-wide time bucket always belong to the same session, so they are pre-aggregated. The window
    then processes at most one row per time bucket, even for a hot key.
    """
    metric_cols = [
        column
        for column in intervals.columns
        if column not in (key, start_col, end_col)
    ]
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(column).alias(column) for column in metric_cols],
    ]
    buckets = intervals.groupBy(
        key, time_bucket_index(col(start_col), gap).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(key).orderBy("_slot")
    active_until = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col(start_col) >= active_until + lit(gap), lit(True))
    return (
        buckets.withColumn("_opens", is_session_start)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
