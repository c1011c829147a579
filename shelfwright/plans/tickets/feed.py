"""Classify export feed entries as ticket files or markers, and detect gaps in the feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from shelfwright.functions.times import SECOND, time_bucket_index, whole_units_between
from shelfwright.operators.ordered import (
    range_partition,
    previous_non_null,
    with_running_aggregates,
)
from shelfwright.sources.shop import Shop

# File name tags that the shop uses for ticket files and for empty-export markers.
TICKET_FILE_TAG = "PT_WSI"
MARKER_TAG = "PT_NO_UPDATE"
ARCHIVE_FOLDER = "PT_archive"

ARCHIVE = "archive"
DELETE = "delete"
IGNORE = "ignore"
MAX_EXPORT_GAP = timedelta(hours=3)


def is_ticket_file() -> Column:
    """Check whether a feed entry is a pick ticket file."""
    return ~col("is_dir") & col("name").contains(TICKET_FILE_TAG)


def is_marker() -> Column:
    """Check whether a feed entry is a marker file for an export with no orders."""
    name = col("name")
    return ~col("is_dir") & name.contains(MARKER_TAG) & ~name.contains(TICKET_FILE_TAG)


def assign_file_actions(entries: DataFrame) -> DataFrame:
    """Assign each entry a post-processing action by name, without reading its content."""
    action = when(is_ticket_file(), ARCHIVE).when(is_marker(), DELETE).otherwise(IGNORE)
    archive_path = when(is_ticket_file(), concat(lit(f"{ARCHIVE_FOLDER}/"), "name"))
    return entries.select(
        col("name").alias("file_name"),
        action.alias("action"),
        archive_path.alias("archive_path"),
    )


def find_export_gaps(entries: DataFrame, longer_than: timedelta) -> DataFrame:
    """Find gaps between consecutive exports that exceed `longer_than`.

    Such a gap cannot fit in a time bucket of that size, so only the first and last export of each
    bucket are needed.
    """
    exports = entries.filter(is_ticket_file() | is_marker())
    buckets = exports.groupBy(
        time_bucket_index(col("modified_at"), longer_than).alias("slot")
    ).agg(
        F.min("modified_at").alias("silent_until"),
        F.max("modified_at").alias("last_export"),
    )
    start = col("silent_from")
    end = col("silent_until")
    return (
        with_running_aggregates(
            range_partition(buckets, [], ["slot"]),
            [],
            silent_from=previous_non_null(col("last_export")),
        )
        .filter(end > start + lit(longer_than))
        .select(
            start, end, whole_units_between(start, end, SECOND).alias("silent_seconds")
        )
    )


def pick_ticket_file_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action (archive, delete or ignore) for each entry in the export folder."""
    return assign_file_actions(Shop(spark, data_dir).export_listing)


def export_feed_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = MAX_EXPORT_GAP
) -> DataFrame:
    """Return feed outages, during which the shop exported neither ticket files nor markers."""
    return find_export_gaps(Shop(spark, data_dir).export_listing, longer_than)
