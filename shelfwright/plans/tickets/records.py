"""Parse and validate ticket files: one record per line, with fields split on every comma."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfwright.functions.numbers import parse_int
from shelfwright.functions.reuse import let, pushdown_barrier
from shelfwright.functions.text import null_if_empty, trim_whitespace
from shelfwright.functions.times import parse_us_date
from shelfwright.plans.orders.terms import ADDRESS_FIELDS
from shelfwright.plans.tickets.feed import is_ticket_file
from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

# Record types and their zero-based field positions. An address spans six fields.
HEADER, DETAIL = "PTH", "PTD"
RECORD_TYPE, TICKET_NUMBER = 0, 2
ORDER_NUMBER = 3
ORDER_DATE = 5
CUSTOMER = 12
RECIPIENT = 19
SHIPPING_METHOD = 32
LINE_NUMBER, SKU, UNITS = 3, 5, 10
QUOTED_ADDRESS_FIELDS = ("name", "street", "city")


def ticket_files(entries: DataFrame) -> DataFrame:
    """Return the `file_name`, `modified_at` and `content` of each ticket file in the feed."""
    files = entries.filter(is_ticket_file())
    return files.select(col("name").alias("file_name"), "modified_at", "content")


def records(files: DataFrame) -> DataFrame:
    """Explode files into one row per line: one-based `record_no`, raw `record` and `fields`."""
    indexed_lines = files.select(
        "file_name", "modified_at", posexplode(_split_lines()).alias("index", "record")
    )
    return indexed_lines.select(
        "file_name",
        "modified_at",
        (col("index") + 1).alias("record_no"),
        "record",
        pushdown_barrier(split("record", ",")).alias("fields"),
    )


def get_field(position: int, fields: Column | str = "fields") -> Column:
    """Return the field at `position`, or null if the record is too short."""
    return get(fields, position)


def parse_address(start: int, fields: Column | str = "fields") -> Column:
    """Parse the address at position `start` into a struct, removing quotes from quoted fields."""

    def parse_field(offset: int, name: str) -> Column:
        text = get_field(start + offset, fields)
        return (
            replace(text, lit('"')) if name in QUOTED_ADDRESS_FIELDS else text
        ).alias(name)

    return struct(
        *[parse_field(offset, name) for offset, name in enumerate(ADDRESS_FIELDS)]
    )


def validate_ticket_files(entries: DataFrame) -> DataFrame:
    """Return ticket files with their first error in `fault` (`reason`, `record_no`), or null.

    Each file is a single row, so validation needs no shuffle or join.
    """

    def validate_record(record: Column, index: Column) -> Column:
        return _build_error(let(split(record, ","), _get_rejection_reason), index + 1)

    errors = F.filter(
        transform(_split_lines(), validate_record),
        lambda error: error["reason"].isNotNull(),
    )
    empty_file_errors = array(_build_error(lit("EMPTY_FILE"), lit(None).cast("int")))
    return ticket_files(entries).withColumn(
        "fault", pushdown_barrier(get(coalesce(errors, empty_file_errors), 0))
    )


def accepted(validated_files: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return validated_files.filter(col("fault").isNull()).drop("fault")


def filter_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files to quarantine. A single invalid record rejects the whole file."""
    return validated_files.filter(col("fault").isNotNull()).select(
        "file_name", "fault.*", "content"
    )


def group_records_by_ticket(files: DataFrame) -> DataFrame:
    """Return one row per ticket in each valid file, with its `records` in file order.

    Records are structs of `record_no` and `fields`. Each file is a single row and a ticket never
    spans files, so records are grouped within that row to avoid a shuffle.
    """
    sorted_records = col("ordered")
    start_offsets = col("starts")

    def key_by_ticket(line: Column, index: Column) -> Column:
        return struct(
            _extract_ticket_number(line).alias("ticket"),
            index.alias("index"),
            line.alias("line"),
        )

    def mark_group_start(record: Column, offset: Column) -> Column:
        return when(
            ~record["ticket"].eqNullSafe(get(sorted_records, offset - 1)["ticket"]),
            offset,
        )

    def extract_group(start: Column, group_index: Column) -> Column:
        end = coalesce(get(start_offsets, group_index + 1), size(sorted_records))
        return transform(
            sequence(start, end - 1),
            lambda offset: parse_record(sorted_records[offset]),
        )

    def parse_record(record: Column) -> Column:
        fields = split(record["line"], ",")
        return struct((record["index"] + 1).alias("record_no"), fields.alias("fields"))

    return (
        files.withColumn(
            "ordered",
            pushdown_barrier(sort_array(transform(_split_lines(), key_by_ticket))),
        )
        .withColumn(
            "starts", array_compact(transform(sorted_records, mark_group_start))
        )
        .select(
            "file_name",
            "modified_at",
            explode(transform(start_offsets, extract_group)).alias("records"),
        )
    )


def count_tickets() -> Column:
    """Count the distinct tickets in a valid file."""
    return size(array_distinct(transform(_split_lines(), _extract_ticket_number)))


def _extract_ticket_number(line: Column) -> Column:
    return get_field(TICKET_NUMBER, split(line, ",", TICKET_NUMBER + 2))


def _split_lines() -> Column:
    """Split the trimmed content into lines, or return null if it is blank."""
    trimmed = null_if_empty(trim_whitespace("content"))
    # Splitting on a single literal character is several times faster than on a regex.
    return split(replace(trimmed, lit("\r\n"), lit("\n")), "\n")


def _build_error(reason: Column, record_no: Column) -> Column:
    return struct(reason.alias("reason"), record_no.alias("record_no"))


def _get_rejection_reason(fields: Column) -> Column:
    is_header, is_detail = (
        get_field(RECORD_TYPE, fields) == record_type
        for record_type in (HEADER, DETAIL)
    )
    last_required_position = (
        when(is_header, SHIPPING_METHOD).when(is_detail, UNITS).otherwise(TICKET_NUMBER)
    )
    line_number, units = (
        parse_int(get_field(position, fields)) for position in (LINE_NUMBER, UNITS)
    )
    return (
        when(size(fields) <= last_required_position, "SHORT_RECORD")
        .when(
            is_header & parse_us_date(get_field(ORDER_DATE, fields)).isNull(),
            "BAD_DATE",
        )
        .when(is_detail & (line_number.isNull() | units.isNull()), "BAD_INT")
    )


def pick_ticket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticket file records, valid or not, split into fields for troubleshooting."""
    return records(ticket_files(Shop(spark, data_dir).export_files)).select(
        "file_name",
        "record_no",
        get_field(RECORD_TYPE).alias("record_type"),
        get_field(TICKET_NUMBER).alias("pick_ticket_number"),
        "fields",
    )


def pick_ticket_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate ticket files and quarantine the invalid ones, reporting the first error in each."""
    quarantine = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark)}/rejected_files"
    )
    rejected_files = filter_rejected_files(
        validate_ticket_files(Shop(spark, data_dir).export_files)
    )
    return quarantine.replace(rejected_files).drop("content")
