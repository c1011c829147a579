"""Submit tickets to the warehouse and record their outcomes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, concat_ws, lit, sha2, size, when

from shelfwright.operators.groups import last_by
from shelfwright.plans.calls import (
    RESPONSE_SORT_COLUMNS,
    is_success,
    get_warehouse_responses,
)
from shelfwright.plans.tickets.documents import (
    to_ticket_documents,
    assemble_tickets,
    payload,
    tickets,
)
from shelfwright.plans.tickets.feed import ARCHIVE_FOLDER, is_marker, is_ticket_file
from shelfwright.plans.tickets.records import (
    accepted,
    validate_ticket_files,
    filter_rejected_files,
)
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.folder import DropFolder
from shelfwright.sources.queue import QueueFolder
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

log = logging.getLogger(__name__)

SUBMISSION_KEY = ["file_name", "pick_ticket_number"]
CREATED = "created"
FAILED = "failed"
PENDING = "pending"


def submissions(documents: DataFrame) -> DataFrame:
    """Return each ticket's `payload`, with the line count and total units for the outcome table."""
    total_units = aggregate(
        "line_items.units", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return documents.select(
        *SUBMISSION_KEY,
        "order_number",
        size("line_items").cast("long").alias("line_count"),
        total_units.alias("units"),
        payload(),
    )


def outcomes(submitted_tickets: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Return each submission's `outcome` from its latest response, with any failure `reason`."""
    latest_responses = last_by(
        get_warehouse_responses(api_calls), SUBMISSION_KEY, RESPONSE_SORT_COLUMNS
    )
    outcome = when(col("call_id").isNull(), PENDING).when(is_success(), CREATED)
    return submitted_tickets.join(latest_responses, SUBMISSION_KEY, "left").select(
        *SUBMISSION_KEY,
        "order_number",
        "line_count",
        "units",
        outcome.otherwise(FAILED).alias("outcome"),
        when(~is_success(), col("reason")).alias("reason"),
    )


class TicketUploader:
    """Writes tickets to a JSON Lines outbox for the warehouse and tracks upload state.

    Every step is idempotent and files are archived last, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.outbox = QueueFolder(spark, f"{path}/ticket_outbox")
        self.submitted = StoredTable(
            spark, f"{path}/submitted_tickets", key=SUBMISSION_KEY
        )
        self.outcomes = StoredTable(spark, f"{path}/ticket_outcomes")
        self.quarantine = StoredTable(spark, f"{path}/unsent_files", key=["file_name"])
        self.markers = StoredTable(spark, f"{path}/markers_to_delete")

    def process(self, folder: DropFolder) -> None:
        """Submit and archive the folder's valid ticket files, and record its marker files.

        An invalid file is left in place because it may still be being written. It is reread only
        when its size or modification time changes, and is removed from quarantine once it passes
        validation. Markers belong to the shop, so deleting them is left to the folder's owner.
        """
        with ScratchTables(self.spark) as scratch:
            entries = scratch.write(folder.entries())
            validated_files = scratch.write(
                validate_ticket_files(folder.read(self._unjudged(entries)))
            )
            file_metadata = entries.select(
                col("name").alias("file_name"), "modified_at", "size"
            )
            rejected_files = filter_rejected_files(validated_files).join(
                file_metadata, "file_name"
            )
            accepted_files = accepted(validated_files)
            pending_tickets = scratch.write(
                submissions(to_ticket_documents(assemble_tickets(accepted_files)))
            )
            token = concat_ws(" ", "file_name", sha2("payload", 256)).alias("token")
            sent_count, *_ = run_concurrently(
                self.spark,
                lambda: self.outbox.send(
                    pending_tickets.select(token, col("payload").alias("body"))
                ),
                lambda: self.submitted.upsert(pending_tickets.drop("payload")),
                lambda: self.quarantine.upsert(rejected_files, delete=accepted_files),
                lambda: self.markers.replace(
                    entries.filter(is_marker()).select("name")
                ),
            )
            folder.archive(accepted_files.select("file_name"), ARCHIVE_FOLDER)
        log.info("%d tickets from %s put in the outbox", sent_count, folder.uri)

    def _unjudged(self, entries: DataFrame) -> DataFrame:
        """Return the ticket files to validate, skipping quarantined files that are unchanged."""
        files = entries.filter(is_ticket_file())
        quarantined_files = self.quarantine.read_existing()
        if quarantined_files is None:
            return files
        quarantined_files = quarantined_files.withColumnRenamed("file_name", "name")
        return files.join(
            quarantined_files, ["name", "modified_at", "size"], "left_anti"
        )

    def record_outcomes(self, api_calls: DataFrame) -> DataFrame:
        """Store and return the outcome of every ticket submitted so far."""
        return self.outcomes.replace(outcomes(self.submitted.read(), api_calls))


def pick_ticket_upload(
    spark: SparkSession, data_dir: str, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Submit the tickets in an export folder, archive their files, and record each outcome."""
    uploader = TicketUploader(spark, output_dir or new_scratch_path(spark))
    uploader.process(DropFolder(spark, export_dir))
    return uploader.record_outcomes(Shop(spark, data_dir).api_calls)


def pick_ticket_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each ticket in the recorded feed, without submitting or archiving."""
    shop = Shop(spark, data_dir)
    return outcomes(submissions(tickets(shop.export_files)), shop.api_calls)
