"""Order fulfillment tracking across the stock ledger, ticket export and warehouse.

Only the earliest timestamp of each event is stored, so the four inputs may arrive in any order and
reloading rows is idempotent.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when, zeroifnull

from shelfwright.operators.groups import last_by
from shelfwright.operators.joins import lookup
from shelfwright.operators.spans import build_pruning_filter
from shelfwright.plans.calls import is_success, get_warehouse_responses
from shelfwright.plans.inventory.ledger import ORDER_PLACED, with_metadata
from shelfwright.plans.orders.terms import CANCELED
from shelfwright.plans.tickets.documents import (
    TICKET_COLUMN,
    to_ticket_documents,
    assemble_tickets,
    has_header,
)
from shelfwright.plans.tickets.records import (
    accepted,
    validate_ticket_files,
    filter_rejected_files,
)
from shelfwright.plans.tickets.upload import SUBMISSION_KEY
from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.runtime.scratch import checkpoint_to_parquet, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources import schemas
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.runner import TriggerConfig, consume_stream

# Fulfillment steps: three order-level ledger event types and two ticket-level steps.
RESERVED = ORDER_PLACED
SHIPPED = "shipment_created"
RELEASED = "order_canceled"
EXPORTED, ACCEPTED = "exported_at", "accepted_at"

_STEP_KEY = ["order_number", TICKET_COLUMN, "step"]
# Sort key for an order's versions; the one that sorts last is current.
_ORDER_VERSION_COLUMNS = ("updated_at", "canceled", "order_number", "placed_at")


def select_order_versions(orders: DataFrame) -> DataFrame:
    """Select the order columns needed to build the timeline."""
    return orders.select(
        col("entity_id").alias("order_id"),
        col("increment_id").alias("order_number"),
        col("created_at").alias("placed_at"),
        col("state").eqNullSafe(CANCELED).alias("canceled"),
        "updated_at",
    )


def extract_ledger_steps(reservations: DataFrame) -> DataFrame:
    """Extract `order_number`, `step` and `at` from ledger entries, with an empty ticket column."""
    is_step = col("event_type").isin(RESERVED, SHIPPED, RELEASED)
    entries = with_metadata(reservations).filter(is_step & isnotnull("order_number"))
    steps = entries.select("order_number", lit(""), "event_type", "created_at")
    return steps.toDF(*_STEP_KEY, "at")


def build_submission_events(documents: DataFrame, acceptances: DataFrame) -> DataFrame:
    """Union ticket export and acceptance events; each row sets only one of the two timestamps."""
    exports = documents.filter(has_header()).select(
        *SUBMISSION_KEY, "order_number", col("modified_at").alias(EXPORTED)
    )
    responses = acceptances.select(
        *SUBMISSION_KEY, col("called_at").alias(ACCEPTED)
    ).dropna()
    return exports.unionByName(responses, allowMissingColumns=True)


def extract_ticket_steps(submissions: DataFrame) -> DataFrame:
    """Unpivot submissions into steps with the same schema as `extract_ledger_steps`.

    An acceptance is omitted until its export file arrives and provides the order number.
    """
    matched = submissions.filter(has_header())
    return matched.unpivot(
        ["order_number", TICKET_COLUMN], [EXPORTED, ACCEPTED], "step", "at"
    ).dropna()


def build_timelines(orders: DataFrame, steps: DataFrame) -> DataFrame:
    """Enrich the output of `select_order_versions` with each order's fulfillment progress.

    `steps` contains the earliest timestamp per order, ticket and step.
    """

    def step_time(step: str) -> Column:
        return when(col("step") == step, col("at"))

    ticket_count = count(step_time(EXPORTED))
    accepted_count = count(step_time(ACCEPTED))
    timestamps = {
        "reserved_at": F.min(step_time(RESERVED)),
        "exported_at": F.min(step_time(EXPORTED)),
        "handed_over_at": when(
            accepted_count == ticket_count, F.max(step_time(ACCEPTED))
        ),
        "shipped_at": F.min(step_time(SHIPPED)),
        "released_at": F.min(step_time(RELEASED)),
    }
    counts = {"tickets": ticket_count, "accepted_tickets": accepted_count}
    progress = steps.groupBy("order_number").agg(
        *[expr.alias(name) for name, expr in (timestamps | counts).items()]
    )
    return lookup(orders, progress, "order_number").select(
        "order_id",
        "order_number",
        "placed_at",
        *timestamps,
        *[zeroifnull(name).alias(name) for name in counts],
        (col("canceled") & (zeroifnull("accepted_tickets") > 0)).alias("recall"),
        "canceled",
        "updated_at",
    )


class TimelineTables:
    """Stores order timelines and the events they are derived from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.records = StoredTable(
            spark, f"{path}/order_timelines", ["order_id"], "order_number"
        )
        self.steps = StoredTable(
            spark, f"{path}/order_steps", _STEP_KEY, "order_number"
        )
        self.submissions = StoredTable(
            spark, f"{path}/ticket_progress", SUBMISSION_KEY, TICKET_COLUMN
        )
        self.quarantine = StoredTable(
            spark, f"{path}/timeline_rejected_files", ["file_name"]
        )

    def load(
        self,
        orders: DataFrame,
        reservations: DataFrame,
        entries: DataFrame,
        acceptances: DataFrame,
        batch: str | None = None,
    ) -> None:
        """Upsert a batch of each input and recompute the timelines of the affected orders."""
        validated = checkpoint_to_parquet(
            validate_ticket_files(repartition_small_scan(entries))
        )
        events = build_submission_events(
            to_ticket_documents(assemble_tickets(accepted(validated))), acceptances
        )
        submissions = _upsert_earliest(self.submissions, events, batch)
        steps = extract_ticket_steps(submissions).union(
            extract_ledger_steps(repartition_small_scan(reservations))
        )
        steps = _upsert_earliest(self.steps, steps, batch)

        order_numbers = steps.select("order_number").union(
            orders.select("order_number")
        )
        order_numbers = checkpoint_to_parquet(order_numbers.distinct())
        pruning_filter = build_pruning_filter(order_numbers, "order_number")

        def filter_affected(df: DataFrame) -> DataFrame:
            return lookup(
                df.filter(pruning_filter), order_numbers, "order_number", "left_semi"
            )

        if (existing := self.records.read_existing()) is not None:
            matched_by_id = self.records.read_matching(orders)
            orders = orders.union(
                filter_affected(existing)
                .unionByName(matched_by_id)
                .select(orders.columns)
            )
        latest_orders = last_by(orders, ["order_id"], _ORDER_VERSION_COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.records.upsert(
                build_timelines(latest_orders, filter_affected(self.steps.read())),
                batch,
            ),
            lambda: self.quarantine.upsert(
                filter_rejected_files(validated).dropDuplicates(["file_name"]), batch
            ),
        )

    def read(self) -> DataFrame:
        return self.records.read().drop("canceled", "updated_at")


def order_fulfillment_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each order's timeline of ledger, export and warehouse events, and flag recalls.

    An order is handed over once all its tickets are accepted. It is flagged for recall if it is
    canceled and the warehouse accepted at least one ticket. Orders with the same order number share
    the same events.
    """
    output_dir = output_dir or new_scratch_path(spark)
    tables = TimelineTables(spark, output_dir)
    read_stream = partial(
        Shop(spark, data_dir).stream, files_per_batch=pace.files_per_batch
    )
    successes = get_warehouse_responses(read_stream(schemas.API_CALLS)).filter(
        is_success()
    )
    inputs = {
        "orders": select_order_versions(read_stream(schemas.ORDERS)),
        "reservations": read_stream(schemas.RESERVATIONS).select(
            "metadata", "created_at"
        ),
        "entries": read_stream(schemas.EXPORT_FILES),
        "acceptances": successes.select(*SUBMISSION_KEY, "called_at"),
    }

    def process_batch(df: DataFrame, batch: str) -> None:
        df = checkpoint_to_parquet(df)
        batch_inputs = {
            name: df.filter(isnotnull(name)).select(f"{name}.*") for name in inputs
        }
        tables.load(**batch_inputs, batch=batch)

    tagged_streams = [df.select(struct("*").alias(name)) for name, df in inputs.items()]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    consume_stream(combined, process_batch, output_dir, "fulfillment", pace)
    return tables.read()


def _upsert_earliest(table: StoredTable, df: DataFrame, batch: str | None) -> DataFrame:
    """Upsert and return each column's minimum across new and stored rows, per key in `df`."""
    merged = checkpoint_to_parquet(_aggregate_min_by_key(df, table.key))
    if (existing := table.read_matching(merged)) is not None:
        merged = checkpoint_to_parquet(
            _aggregate_min_by_key(merged.unionByName(existing), table.key)
        )
    table.upsert(merged, batch)
    return merged


def _aggregate_min_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*[F.min(name).alias(name) for name in value_columns])
