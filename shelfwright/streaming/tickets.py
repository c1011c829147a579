"""Streaming ingestion of the export feed. Files arrive complete, so processing is stateless."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.tickets.documents import (
    to_ticket_documents,
    to_ticket_lines,
    assemble_tickets,
    payloads,
)
from shelfwright.plans.tickets.feed import assign_file_actions
from shelfwright.plans.tickets.records import (
    accepted,
    validate_ticket_files,
    filter_rejected_files,
)
from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.schemas import EXPORT_FILES
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.runner import TriggerConfig, consume_stream


class FeedTables:
    """Appends each batch of the feed to four output tables, exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = StoredTable(spark, f"{path}/feed_lines")
        self.payloads = StoredTable(spark, f"{path}/feed_payloads")
        self.quarantine = StoredTable(spark, f"{path}/feed_rejected_files")
        self.actions = StoredTable(spark, f"{path}/feed_file_actions")

    def handle(self, entries: DataFrame, batch: str) -> None:
        """Process a batch, writing file actions last so consumers never remove an unread file."""
        with ScratchTables(self.spark) as scratch:
            validated = scratch.write(
                validate_ticket_files(repartition_small_scan(entries))
            )
            tickets, _ = run_concurrently(
                self.spark,
                lambda: scratch.write(assemble_tickets(accepted(validated))),
                lambda: self.quarantine.append(filter_rejected_files(validated), batch),
            )
            run_concurrently(
                self.spark,
                lambda: self.lines.append(to_ticket_lines(tickets), batch),
                lambda: self.payloads.append(
                    payloads(to_ticket_documents(tickets)), batch
                ),
            )
        self.actions.append(assign_file_actions(entries), batch)


def pick_ticket_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream the export feed and append the ticket lines and payloads from each new file."""
    output_dir = output_dir or new_scratch_path(spark)
    tables = FeedTables(spark, output_dir)
    entries = Shop(spark, data_dir).stream(EXPORT_FILES, pace.files_per_batch)
    consume_stream(entries, tables.handle, output_dir, "pick_ticket", pace)
    return tables.lines.read()
