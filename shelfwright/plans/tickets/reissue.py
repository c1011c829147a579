"""Reissue tickets for orders that have none in the shop's export."""

import math
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    to_date,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfwright.functions.text import coalesce_empty
from shelfwright.functions.times import DEFAULT_AS_OF, format_us_date
from shelfwright.operators.groups import first_by
from shelfwright.operators.joins import lookup
from shelfwright.plans.orders.documents import OrderTables, validate_headers, documents
from shelfwright.plans.orders.terms import ADDRESS_FIELDS
from shelfwright.plans.tickets import records as layout
from shelfwright.plans.tickets.documents import TICKET_COLUMN, assemble_tickets, tickets
from shelfwright.plans.tickets.feed import TICKET_FILE_TAG
from shelfwright.plans.tickets.handover import (
    NO_TICKET,
    HANDOVER_SLA,
    find_stuck_orders,
    find_overdue_orders,
)
from shelfwright.runtime.scratch import (
    ScratchTables,
    checkpoint_to_parquet,
    new_scratch_path,
)
from shelfwright.sources.folder import DropFolder
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

# A reissued ticket's number is this prefix followed by the order ID.
TICKET_NUMBER_PREFIX = "R"
STAGING_FOLDER = "PT_staging"
TICKETS_PER_FILE = 1_000


def get_most_common_shipping_methods(
    orders: DataFrame, exported_tickets: DataFrame
) -> DataFrame:
    """Map each `shipping` description to the most common `shipping_method` on its tickets."""
    tickets_with_method = exported_tickets.filter(col("shipping_method") != "")
    ticket_counts = tickets_with_method.groupBy(
        "order_number", "shipping_method"
    ).count()
    descriptions = orders.select("increment_id", "shipping_description").distinct()
    candidate_methods = (
        lookup(
            descriptions.toDF("order_number", "shipping"),
            ticket_counts,
            "order_number",
            "inner",
        )
        .groupBy("shipping", "shipping_method")
        .agg((-F.sum("count")).alias("rarity"))
    )
    return first_by(
        candidate_methods, ["shipping"], ["rarity", "shipping_method"]
    ).drop("rarity")


def render_tickets(orders: DataFrame) -> DataFrame:
    """Render order documents with a `shipping_method` as `order_id` and ticket `content` rows."""
    ticket_number = concat(lit(TICKET_NUMBER_PREFIX), col("id").cast("string"))

    def render_record(record_type: str, values: Mapping[int, Column]) -> Column:
        return _format_record(
            {
                layout.RECORD_TYPE: lit(record_type),
                layout.TICKET_NUMBER: ticket_number,
                **values,
            }
        )

    def map_address_fields(start: int, column: str) -> dict[int, Column]:
        return {
            position: col(column)[name]
            for position, name in enumerate(ADDRESS_FIELDS, start)
        }

    def render_detail(line: Column, index: Column) -> Column:
        item_fields = {layout.SKU: line["sku"], layout.UNITS: line["quantity"]}
        return render_record(
            layout.DETAIL, {layout.LINE_NUMBER: index + 1, **item_fields}
        )

    header_fields = {
        layout.ORDER_NUMBER: col("order_number"),
        layout.ORDER_DATE: format_us_date(to_date("created_at")),
        **map_address_fields(layout.CUSTOMER, "customer"),
        **map_address_fields(layout.RECIPIENT, "recipient"),
        layout.SHIPPING_METHOD: col("shipping_method"),
    }
    content = concat_ws(
        "",
        render_record(layout.HEADER, header_fields),
        transform("line_items", render_detail),
    )
    return orders.select(col("id").alias("order_id"), content.alias("content"))


def find_orders_without_document(
    stuck_orders: DataFrame, validated_headers: DataFrame
) -> DataFrame:
    """Return stuck orders for which no ticket can be generated, each with the `reason`."""
    joined = stuck_orders.join(
        validated_headers.select("id", "reason"), col("order_id") == col("id"), "left"
    )
    reason = when(isnull("id"), "NO_PAYMENT").otherwise(col("reason"))
    return joined.select(*stuck_orders.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def parse_issued_tickets(issued_tickets: DataFrame) -> DataFrame:
    """Parse issued tickets with the same parser that the upload uses."""
    return assemble_tickets(issued_tickets.withColumn("modified_at", lit(None))).select(
        substr(TICKET_COLUMN, lit(len(TICKET_NUMBER_PREFIX) + 1))
        .cast("long")
        .alias("order_id"),
        TICKET_COLUMN,
        "header.*",
        col("details.line").alias("line_items"),
    )


class TicketIssuer:
    """Writes each order's ticket to an export folder exactly once.

    Files are staged in a subfolder and moved to the export folder after their tickets are recorded.
    The upload therefore never sees a partial file, and the next run publishes any files that an
    interrupted run recorded.
    """

    def __init__(self, spark: SparkSession, path: str, folder: DropFolder):
        self.issued = StoredTable(
            spark, f"{path}/reissued_tickets", sorted_by="order_id"
        )
        self.folder = folder

    def issue(self, rendered_tickets: DataFrame, tickets_per_file: int) -> None:
        """Issue tickets from `render_tickets`, skipping orders this issuer has already ticketed."""
        if (already_issued := self.issued.read_existing()) is not None:
            rendered_tickets = rendered_tickets.join(
                already_issued, "order_id", "left_anti"
            )
        with ScratchTables(rendered_tickets.sparkSession) as scratch:
            pending_tickets = scratch.write(
                _assign_file_names(scratch.write(rendered_tickets), tickets_per_file)
            )
            sorted_tickets = sort_array(collect_list(struct("order_id", "content")))
            files = pending_tickets.groupBy("file_name").agg(
                concat_ws("", sorted_tickets["content"])
            )
            staging = self.folder.stage(files, STAGING_FOLDER)
            self.issued.append(pending_tickets)
            recorded_files = (
                self.issued.read().select(col("file_name").alias("name")).distinct()
            )
            files_to_publish = (
                staging.entries()
                .join(recorded_files, "name", "left_semi")
                .select("name")
            )
            self.folder.release(scratch.write(files_to_publish), STAGING_FOLDER)


def pick_ticket_reissue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    waiting_for: timedelta = HANDOVER_SLA,
    tickets_per_file: int = TICKETS_PER_FILE,
) -> DataFrame:
    """Write upload-ready ticket files for orders that are stuck without a ticket.

    Files are written to `export_dir`, which defaults to `ticket_files` in the output folder.
    Returns the tickets of currently stuck orders, whether issued by this run or an earlier one.
    Stuck orders that cannot be converted to a document are written to `unticketed_orders` instead.
    """
    if tickets_per_file < 1:
        raise ValueError("tickets_per_file must be positive")
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    folder = DropFolder(spark, export_dir or f"{output_dir}/ticket_files")
    issuer = TicketIssuer(spark, output_dir, folder)
    unticketed_table = StoredTable(spark, f"{output_dir}/unticketed_orders")
    with ScratchTables(spark) as scratch:
        exported_tickets = tickets(shop.export_files).select(
            TICKET_COLUMN, "order_number", "shipping_method"
        )
        exported_tickets = scratch.write(exported_tickets)
        overdue_orders = find_overdue_orders(
            shop.orders, shop.items, as_of, waiting_for
        )
        stuck_orders = find_stuck_orders(
            overdue_orders, exported_tickets, shop.api_calls
        )
        orders_to_reissue = scratch.write(
            stuck_orders.filter(col("stage") == NO_TICKET).drop("stage")
        )
        tables = OrderTables.of(shop).restricted_to(
            orders_to_reissue.select("order_id"), scratch
        )
        validated_headers = scratch.write(validate_headers(tables))
        unticketed_table.replace(
            find_orders_without_document(orders_to_reissue, validated_headers)
        )
        shipping_methods = get_most_common_shipping_methods(
            shop.orders, exported_tickets
        )
        rendered_tickets = render_tickets(
            lookup(documents(validated_headers, tables), shipping_methods, "shipping")
        )
        issuer.issue(rendered_tickets, tickets_per_file)
        return checkpoint_to_parquet(
            parse_issued_tickets(
                issuer.issued.read().join(orders_to_reissue, "order_id", "left_semi")
            )
        )


def _format_record(values: Mapping[int, Column]) -> Column:
    """Format a comma-separated line with each value at its field position.

    The format has no escaping, so commas, quotes and line breaks are replaced with spaces.
    """
    reserved_chars = ',"\r\n'
    sanitized_values = {
        position: translate(
            coalesce_empty(value.cast("string")),
            reserved_chars,
            " " * len(reserved_chars),
        )
        for position, value in values.items()
    }
    fields = [
        sanitized_values.get(position, lit("")) for position in range(max(values) + 1)
    ]
    return concat(concat_ws(",", *fields), lit("\n"))


def _assign_file_names(rendered_tickets: DataFrame, tickets_per_file: int) -> DataFrame:
    """Add a `file_name` containing the file's lowest order ID, so later runs never reuse it."""
    num_files = max(math.ceil(rendered_tickets.count() / tickets_per_file), 1)
    min_order_id = F.min("order_id").over(
        Window.partitionBy(pmod(xxhash64("order_id"), lit(num_files)))
    )
    file_name = format_string(
        f"{TICKET_FILE_TAG}_{TICKET_NUMBER_PREFIX}%d.csv", min_order_id
    )
    return rendered_tickets.withColumn("file_name", file_name)
