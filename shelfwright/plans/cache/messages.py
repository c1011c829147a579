"""Encode, decode and validate queue messages, which are base64-encoded JSON products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, struct, when

from shelfwright.functions import json_text
from shelfwright.functions.logic import all_of
from shelfwright.functions.numbers import MONEY_TYPE
from shelfwright.functions.reuse import let, pushdown_barrier
from shelfwright.functions.text import from_base64, is_base64, coalesce_empty, to_base64
from shelfwright.plans.catalog.products import PRODUCT_FIELDS
from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

# Maps JSON payload fields to product columns, in serialization order.
PAYLOAD_FIELD_MAP = {
    "Name": "name",
    "Sku": "sku",
    "Price": "price",
    "Description": "description",
    "Upc": "upc",
}
_OPTIONAL_TEXT_FIELDS = ("Name", "Description", "Upc")

# Deduplication key for deliveries.
DELIVERY_KEY = ["message_id", "delivered_at"]


def build_product_payload() -> Column:
    """Serialize the product columns as JSON."""
    fields = [col(column).alias(field) for field, column in PAYLOAD_FIELD_MAP.items()]
    return json_text.to_json(struct(*fields))


def build_product_message() -> Column:
    """Encode the product columns as a base64 queue message."""
    return to_base64(build_product_payload())


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse each JSON `payload` into `sku` and product fields, setting `reason` if invalid."""

    def extract_product(fields: Column) -> Column:
        price = json_text.number_value(fields["Price"], MONEY_TYPE)
        has_valid_types = all_of(
            json_text.is_optional_string(fields[f]) for f in _OPTIONAL_TEXT_FIELDS
        )
        return struct(
            json_text.string_value(fields["Sku"]).alias("sku"),
            *[
                json_text.string_value(fields[f]).alias(PAYLOAD_FIELD_MAP[f])
                for f in _OPTIONAL_TEXT_FIELDS
            ],
            when(fields["Price"].isNull(), 0).otherwise(price).alias("price"),
            fields.isNotNull().alias("_is_object"),
            has_valid_types.alias("_well_typed"),
        )

    reason = (
        when(~col("_is_object"), "BAD_JSON")
        .when(isnull("sku"), "MISSING_SKU")
        .when(isnull("price") | ~col("_well_typed"), "BAD_FIELD")
    )
    product = let(
        json_text.parse_json_object(col("payload"), list(PAYLOAD_FIELD_MAP)),
        extract_product,
    )
    return (
        df.select("*", inline(array(product)))
        .withColumn("reason", reason)
        .drop("_is_object", "_well_typed")
    )


def decode(deliveries: DataFrame) -> DataFrame:
    """Decode each body into a JSON `payload` and product fields, setting `reason` if invalid."""
    body = col("body")
    reason = (
        when(col("payload").isNull() & ~is_base64(body), "BAD_BASE64")
        .when(coalesce_empty(body) == "", "EMPTY_BODY")
        .otherwise(col("reason"))
    )
    with_payload = deliveries.withColumn("payload", pushdown_barrier(from_base64(body)))
    return parse_payloads(with_payload).withColumn("reason", reason)


def filter_valid_deliveries(decoded: DataFrame) -> DataFrame:
    """Return the decoded deliveries that passed validation and can be cached."""
    return decoded.filter(col("reason").isNull()).drop("reason", "body")


def filter_invalid_deliveries(decoded: DataFrame) -> DataFrame:
    """Return deduplicated invalid deliveries with their raw bodies, for quarantine."""
    invalid = decoded.filter(col("reason").isNotNull())
    return invalid.select(*DELIVERY_KEY, "reason", "body").distinct()


def cache_writes(deliveries: DataFrame) -> DataFrame:
    """Decode deliveries and return the valid ones with their product fields."""
    return filter_valid_deliveries(decode(deliveries)).select(
        "sku", "message_id", "enqueued_at", "delivered_at", "payload", *PRODUCT_FIELDS
    )


def cache_message_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the product queue and quarantine invalid deliveries."""
    output_dir = output_dir or new_scratch_path(spark)
    quarantine = StoredTable(spark, f"{output_dir}/invalid_deliveries")
    return quarantine.replace(
        filter_invalid_deliveries(decode(Shop(spark, data_dir).deliveries))
    ).drop("body")
