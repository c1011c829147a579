"""Extract lookups and warehouse responses from the HTTP log, which may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

ORDER_ROUTE = "orders"
PRODUCT_ROUTE = "products"
TICKET_ROUTE = "picktickets"

# Sort key for responses; the greatest value is the latest response.
RESPONSE_SORT_COLUMNS = ("called_at", "call_id")


def get_order_requests(api_calls: DataFrame) -> DataFrame:
    """Return the `call_id` and `order_number` of each order lookup, deduplicated."""
    requests = api_calls.filter(col("route") == ORDER_ROUTE)
    return requests.select("call_id", col("call_key").alias("order_number")).distinct()


def get_product_calls(api_calls: DataFrame) -> DataFrame:
    """Return the `call_id`, `sku` and `called_at` of product lookups, including duplicates."""
    calls = api_calls.filter(col("route") == PRODUCT_ROUTE)
    return calls.select("call_id", col("call_key").alias("sku"), "called_at")


def product_requests(api_calls: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `get_product_calls`."""
    return get_product_calls(api_calls).distinct()


def get_warehouse_responses(api_calls: DataFrame) -> DataFrame:
    """Return warehouse responses to pick ticket submissions, including duplicates."""
    responses = api_calls.filter(
        (col("route") == TICKET_ROUTE) & col("call_key").isNotNull()
    )
    return responses.drop("route", "caller").withColumnRenamed(
        "call_key", "pick_ticket_number"
    )


def is_success() -> Column:
    """Check whether a response has a 2xx status. Timeouts have no status and count as failures."""
    return coalesce(col("status_code").between(200, 299), lit(False))
