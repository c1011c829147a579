"""Build pick ticket documents from records grouped by file and ticket number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfwright.functions import json_text
from shelfwright.functions.times import parse_us_date
from shelfwright.plans.tickets import records as layout
from shelfwright.plans.tickets.records import (
    accepted,
    parse_address,
    validate_ticket_files,
    get_field,
    group_records_by_ticket,
    filter_rejected_files,
)
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

# Warehouse codes for the shop's store and channel. A ticket without a header has no store.
STORE, NO_STORE, CHANNEL = 1, 0, 1

TICKET_COLUMN = "pick_ticket_number"
# When a ticket appears in several files, the version that sorts last by these columns is current.
VERSION_SORT_COLUMNS = ("modified_at", "file_name")


def assemble_tickets(files: DataFrame) -> DataFrame:
    """Parse valid files into one row per ticket, with its last `header` and ordered `details`."""

    def filter_by_type(record_type: str) -> Column:
        return F.filter(
            "records",
            lambda record: get_field(layout.RECORD_TYPE, record["fields"])
            == record_type,
        )

    def parse_header(record: Column) -> Column:
        fields = record["fields"]
        return struct(
            get_field(layout.ORDER_NUMBER, fields).alias("order_number"),
            parse_us_date(get_field(layout.ORDER_DATE, fields)).alias("order_date"),
            parse_address(layout.CUSTOMER, fields).alias("customer"),
            parse_address(layout.RECIPIENT, fields).alias("recipient"),
            get_field(layout.SHIPPING_METHOD, fields).alias("shipping_method"),
        )

    def parse_detail(record: Column) -> Column:
        line = struct(
            get_field(layout.LINE_NUMBER, record["fields"])
            .try_cast("int")
            .alias("line_number"),
            get_field(layout.SKU, record["fields"]).alias("sku"),
            get_field(layout.UNITS, record["fields"]).try_cast("int").alias("units"),
        )
        return struct(record["record_no"].alias("record_no"), line.alias("line"))

    return group_records_by_ticket(files).select(
        "file_name",
        "modified_at",
        get_field(layout.TICKET_NUMBER, col("records")[0]["fields"]).alias(
            TICKET_COLUMN
        ),
        try_element_at(
            transform(filter_by_type(layout.HEADER), parse_header), lit(-1)
        ).alias("header"),
        transform(filter_by_type(layout.DETAIL), parse_detail).alias("details"),
    )


def to_ticket_documents(assembled_tickets: DataFrame) -> DataFrame:
    """Map assembled tickets to the warehouse schema, keeping the source file's `modified_at`."""
    return assembled_tickets.select(
        "file_name",
        "pick_ticket_number",
        "header.*",
        when(col("header").isNull(), NO_STORE).otherwise(STORE).alias("store"),
        lit(CHANNEL).alias("channel"),
        col("details.line").alias("line_items"),
        "modified_at",
    )


def to_ticket_lines(assembled_tickets: DataFrame) -> DataFrame:
    """Flatten assembled tickets to one row per detail record, with the main header fields."""
    return assembled_tickets.select("*", inline("details")).select(
        "file_name",
        "record_no",
        "pick_ticket_number",
        "header.order_number",
        "header.order_date",
        "header.shipping_method",
        "line.*",
    )


def tickets(entries: DataFrame) -> DataFrame:
    """Parse all valid ticket files in the feed into ticket documents."""
    return to_ticket_documents(
        assemble_tickets(accepted(validate_ticket_files(entries)))
    )


def has_header() -> Column:
    """Check whether a document has a header record, which always sets its order number."""
    return col("order_number").isNotNull()


def payload() -> Column:
    """Serialize a document to the warehouse's JSON format. The warehouse populates null fields."""

    def build_struct(**fields: Column) -> Column:
        return struct(*[value.alias(name) for name, value in fields.items()])

    null_string = lit(None).cast("string")

    def build_line_item(line: Column) -> Column:
        return build_struct(
            pickTicketNumber=null_string,
            lineNumber=line["line_number"],
            action=null_string,
            sku=line["sku"],
            units=line["units"],
            unitsToShip=lit(0),
            createdAt=null_string,
            updatedAt=null_string,
        )

    ticket = build_struct(
        pickTicketNumber=col("pick_ticket_number"),
        orderNumber=col("order_number"),
        action=null_string,
        store=col("store"),
        customer=col("customer"),
        recipient=col("recipient"),
        shippingMethod=col("shipping_method"),
        lineItems=transform("line_items", build_line_item),
        orderDate=concat(col("order_date").cast("string"), lit("T00:00:00")),
        channel=col("channel"),
        createdAt=null_string,
        updatedAt=null_string,
    )
    return json_text.to_json(ticket).alias("payload")


def payloads(documents: DataFrame) -> DataFrame:
    """Return the key columns and JSON `payload` of each document."""
    return documents.select("file_name", "pick_ticket_number", payload())


def pick_ticket_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tickets from valid files as nested documents and quarantine the invalid files."""
    output_dir = output_dir or new_scratch_path(spark)
    table = StoredTable(spark, f"{output_dir}/tickets")
    quarantine = StoredTable(spark, f"{output_dir}/rejected_files")
    with ScratchTables(spark) as scratch:
        validated_files = scratch.write(
            validate_ticket_files(Shop(spark, data_dir).export_files)
        )
        stored_documents, _ = run_concurrently(
            spark,
            lambda: table.replace(
                to_ticket_documents(assemble_tickets(accepted(validated_files))).drop(
                    "modified_at"
                )
            ),
            lambda: quarantine.replace(filter_rejected_files(validated_files)),
        )
    return stored_documents


def pick_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticket line item, with its order and shipping method."""
    return to_ticket_lines(
        assemble_tickets(
            accepted(validate_ticket_files(Shop(spark, data_dir).export_files))
        )
    )


def pick_ticket_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload to submit to the warehouse for each ticket."""
    return payloads(tickets(Shop(spark, data_dir).export_files))
