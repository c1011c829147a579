"""Track whether and when the warehouse accepted tickets and their orders."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from shelfwright.functions.times import (
    DEFAULT_AS_OF,
    HOUR,
    SECOND,
    timestamp_ntz_lit,
    whole_units_between,
)
from shelfwright.operators.joins import lookup
from shelfwright.plans.calls import (
    RESPONSE_SORT_COLUMNS,
    is_success,
    get_warehouse_responses,
)
from shelfwright.plans.orders.terms import (
    PROCESSING,
    rename_order_key,
    deduplicate_orders_by_number,
    filter_simple_items,
)
from shelfwright.plans.tickets.documents import TICKET_COLUMN, has_header, tickets
from shelfwright.sources.shop import Shop

HANDOVER_SLA = timedelta(hours=24)
NO_TICKET = "NO_TICKET"
NOT_ACCEPTED = "NOT_ACCEPTED"


def find_unaccepted_tickets(api_calls: DataFrame) -> DataFrame:
    """Return submitted tickets that have no successful response, each with its latest response."""
    latest_response = max_by(
        struct("file_name", "status_code", "reason"), struct(*RESPONSE_SORT_COLUMNS)
    )
    responses = get_warehouse_responses(api_calls)
    accepted_tickets = responses.filter(is_success()).select(TICKET_COLUMN).distinct()
    return (
        responses.filter(~is_success())
        .distinct()
        .groupBy(TICKET_COLUMN)
        .agg(
            count("*").alias("attempts"),
            F.min("called_at").alias("first_attempt_at"),
            F.max("called_at").alias("last_attempt_at"),
            latest_response.alias("latest"),
        )
        .join(accepted_tickets, TICKET_COLUMN, "left_anti")
        .select(
            TICKET_COLUMN, "attempts", "first_attempt_at", "last_attempt_at", "latest.*"
        )
    )


def find_duplicate_acceptances(api_calls: DataFrame) -> DataFrame:
    """Return tickets with more than one successful response, and their source file counts."""
    return (
        get_warehouse_responses(api_calls)
        .filter(is_success())
        .distinct()
        .groupBy(TICKET_COLUMN)
        .agg(
            count("*").alias("acceptances"),
            count_distinct("file_name").alias("files"),
            F.min("called_at").alias("first_accepted_at"),
            F.max("called_at").alias("last_accepted_at"),
        )
        .filter(col("acceptances") > 1)
    )


def find_overdue_orders(
    orders: DataFrame, items: DataFrame, as_of: datetime, waiting_for: timedelta
) -> DataFrame:
    """Return orders in processing that have items to pick and are at least `waiting_for` old."""
    is_overdue = col("created_at") <= timestamp_ntz_lit(as_of - waiting_for)
    return (
        rename_order_key(orders)
        .filter((col("state") == PROCESSING) & is_overdue)
        .join(
            filter_simple_items(items).select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        .select(
            "order_id",
            col("increment_id").alias("order_number"),
            whole_units_between(
                col("created_at"), timestamp_ntz_lit(as_of), HOUR
            ).alias("hours_waiting"),
        )
    )


def find_stuck_orders(
    overdue_orders: DataFrame, documents: DataFrame, api_calls: DataFrame
) -> DataFrame:
    """Return overdue orders that have no accepted ticket, with the `stage` they are stuck at."""
    accepted_tickets = (
        get_warehouse_responses(api_calls)
        .filter(is_success())
        .select(TICKET_COLUMN)
        .distinct()
    )
    acceptance_counts = (
        lookup(
            documents.filter(has_header()),
            accepted_tickets.withColumn("accepted", lit(True)),
            TICKET_COLUMN,
        )
        .groupBy("order_number")
        .agg(count("accepted").alias("acceptances"))
    )
    has_no_ticket = col("acceptances").isNull()
    stage = when(has_no_ticket, NO_TICKET).otherwise(NOT_ACCEPTED)
    return (
        lookup(overdue_orders, acceptance_counts, "order_number")
        .filter(has_no_ticket | (col("acceptances") == 0))
        .select("order_id", "order_number", stage.alias("stage"), "hours_waiting")
    )


def compute_handover_latencies(
    orders: DataFrame, documents: DataFrame, api_calls: DataFrame
) -> DataFrame:
    """Return each accepted order's `order_date` and `seconds` from creation to first acceptance."""
    join_keys = ["file_name", TICKET_COLUMN]
    acceptances = (
        get_warehouse_responses(api_calls)
        .filter(is_success())
        .groupBy(*join_keys)
        .agg(F.min("called_at").alias("accepted_at"))
    )
    latency_seconds = whole_units_between(col("created_at"), col("accepted_at"), SECOND)
    return (
        documents.filter(has_header())
        .join(acceptances, join_keys)
        .groupBy("order_number")
        .agg(F.min("accepted_at").alias("accepted_at"))
        .join(deduplicate_orders_by_number(orders, ["created_at"]), "order_number")
        .select(
            to_date("created_at").alias("order_date"), latency_seconds.alias("seconds")
        )
    )


def compute_daily_latency_percentiles(order_latencies: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles.

    Uses a histogram with one row per day and second of latency, regardless of order volume.
    """

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("of_day") * percent, col("seconds"))
        )

    day_window = Window.partitionBy("order_date")
    return (
        order_latencies.groupBy("order_date", "seconds")
        .agg(count("*").alias("orders"))
        .withColumn("so_far", F.sum("orders").over(day_window.orderBy("seconds")))
        .withColumn("of_day", F.sum("orders").over(day_window))
        .groupBy("order_date")
        .agg(
            F.sum("orders").alias("order_count"),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def pick_ticket_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that the warehouse never accepted and that should be retried."""
    return find_unaccepted_tickets(Shop(spark, data_dir).api_calls)


def pick_ticket_double_acceptances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that the warehouse accepted more than once and may ship twice."""
    return find_duplicate_acceptances(Shop(spark, data_dir).api_calls)


def orders_awaiting_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    waiting_for: timedelta = HANDOVER_SLA,
) -> DataFrame:
    """Return orders in processing that are overdue for handover, and the stage each is stuck at."""
    shop = Shop(spark, data_dir)
    overdue_orders = find_overdue_orders(shop.orders, shop.items, as_of, waiting_for)
    return find_stuck_orders(overdue_orders, tickets(shop.export_files), shop.api_calls)


def order_to_warehouse_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from order creation to warehouse acceptance by order date."""
    shop = Shop(spark, data_dir)
    return compute_daily_latency_percentiles(
        compute_handover_latencies(
            shop.orders, tickets(shop.export_files), shop.api_calls
        )
    )
