"""Workload summaries and warehouse pick lists for scheduled upload runs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    to_date,
    when,
)

from shelfwright.functions.numbers import coalesce_zero
from shelfwright.operators.groups import last_by
from shelfwright.operators.joins import lookup
from shelfwright.plans.catalog.products import products
from shelfwright.plans.tickets.documents import VERSION_SORT_COLUMNS, tickets
from shelfwright.plans.tickets.feed import is_marker, is_ticket_file
from shelfwright.plans.tickets.records import validate_ticket_files, count_tickets
from shelfwright.sources.shop import Shop

# The hours of the day at which the export folder is uploaded.
UPLOAD_HOURS = (9, 11, 21)


def next_upload_run(hours: Sequence[int]) -> Column:
    """Return the first scheduled run at or after a file's `modified_at`, as `run_at`."""
    modified_at = col("modified_at")
    midnight = to_date(modified_at).cast("timestamp_ntz")
    run_times = [
        midnight + lit(timedelta(hours=hour))
        for hour in [*sorted(hours), min(hours) + 24]
    ]
    return coalesce(
        *[when(run_at >= modified_at, run_at) for run_at in run_times]
    ).alias("run_at")


def summarize_runs(entries: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Count the entries of each type, the rejected files and the tickets for each run."""
    entry_counts = entries.groupBy(next_upload_run(hours)).agg(
        count_if(is_ticket_file()).alias("ticket_files"),
        count_if(is_marker()).alias("marker_files"),
        count_if(~is_ticket_file() & ~is_marker()).alias("ignored_entries"),
    )
    is_valid = col("fault").isNull()
    validation_counts = (
        validate_ticket_files(entries)
        .groupBy(next_upload_run(hours))
        .agg(
            count("fault").alias("rejected_files"),
            F.sum(when(is_valid, count_tickets())).alias("tickets"),
        )
    )
    zero_filled_counts = {
        name: coalesce_zero(name) for name in ("rejected_files", "tickets")
    }
    return entry_counts.join(validation_counts, "run_at", "left").withColumns(
        zero_filled_counts
    )


def build_pick_lists(
    documents: DataFrame, catalog_products: DataFrame, hours: Sequence[int]
) -> DataFrame:
    """Sum units per run and SKU, using only the latest version of each ticket within a run."""
    versions = documents.select(
        next_upload_run(hours),
        "pick_ticket_number",
        *VERSION_SORT_COLUMNS,
        "line_items"
    )
    totals = (
        last_by(versions, ["run_at", "pick_ticket_number"], VERSION_SORT_COLUMNS)
        .select("run_at", "pick_ticket_number", inline("line_items"))
        .groupBy("run_at", "sku")
        .agg(
            F.sum("units").alias("units"),
            count_distinct("pick_ticket_number").alias("tickets"),
        )
    )
    return lookup(totals, catalog_products.select("sku", "name", "upc"), "sku")


def pick_ticket_run_summary(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = UPLOAD_HOURS
) -> DataFrame:
    """Return file, marker, reject and ticket counts for each scheduled upload run."""
    return summarize_runs(Shop(spark, data_dir).export_files, hours)


def warehouse_pick_list(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = UPLOAD_HOURS
) -> DataFrame:
    """Return the units to pick per SKU after each upload run, with product names and barcodes."""
    shop = Shop(spark, data_dir)
    return build_pick_lists(tickets(shop.export_files), products(shop.catalog), hours)
