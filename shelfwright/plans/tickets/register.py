"""Maintain a register of the current version of each ticket across resends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from shelfwright.operators.groups import last_by
from shelfwright.operators.joins import lookup
from shelfwright.operators.spans import build_pruning_filter, split_by_time
from shelfwright.plans.tickets.documents import (
    TICKET_COLUMN,
    VERSION_SORT_COLUMNS,
    to_ticket_documents,
    assemble_tickets,
    tickets,
)
from shelfwright.plans.tickets.records import (
    accepted,
    validate_ticket_files,
    filter_rejected_files,
)
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

VERSION_COLUMNS = (
    TICKET_COLUMN,
    "file_name",
    "modified_at",
    "order_number",
    "line_items",
)


def build_register_rows(versions: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each ticket's latest version, with its file count and first-seen timestamp."""
    occurrence_stats = occurrences.groupBy(TICKET_COLUMN).agg(
        count("*").alias("versions"), F.min("modified_at").alias("first_seen_at")
    )
    return last_by(versions, [TICKET_COLUMN], VERSION_SORT_COLUMNS).join(
        occurrence_stats, TICKET_COLUMN
    )


def find_unit_changes(documents: DataFrame) -> DataFrame:
    """Find SKUs whose units differ between the first and current version of each resent ticket."""

    def sum_units(version: int) -> Column:
        return F.sum(when(col("version") == version, col("units")).otherwise(0))

    content = struct("file_name", "line_items")
    sort_key = struct(*VERSION_SORT_COLUMNS)
    return (
        documents.groupBy(TICKET_COLUMN)
        .agg(
            min_by(content, sort_key).alias("first"),
            max_by(content, sort_key).alias("current"),
        )
        .filter(col("first.file_name") != col("current.file_name"))
        .select(
            TICKET_COLUMN,
            col("first.file_name").alias("first_file"),
            col("current.file_name").alias("current_file"),
            posexplode(array("first", "current")).alias("version", "content"),
        )
        .select("*", inline("content.line_items"))
        .groupBy(TICKET_COLUMN, "first_file", "current_file", "sku")
        .agg(sum_units(0).alias("first_units"), sum_units(1).alias("current_units"))
        .filter(col("first_units") != col("current_units"))
    )


class TicketRegister:
    """Tracks current tickets, the files each appeared in, and the loaded and quarantined files.

    Tables are sorted by their lookup key so that a batch reads only the relevant ranges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.current = StoredTable(
            spark, f"{path}/ticket_register", [TICKET_COLUMN], sorted_by=TICKET_COLUMN
        )
        self.quarantine = StoredTable(
            spark, f"{path}/unregistered_files", key=["file_name"]
        )
        self._sightings = StoredTable(
            spark, f"{path}/ticket_sightings", sorted_by=TICKET_COLUMN
        )
        self._loaded = StoredTable(spark, f"{path}/registered_files", sorted_by="name")

    def merge(self, entries: DataFrame) -> None:
        """Upsert tickets from new files, skipping already loaded files without parsing them.

        Files are marked as loaded last, so an interrupted batch is reprocessed. Versions are
        counted from deduplicated occurrences, so a retry does not double-count them.
        """
        loaded_files = self._loaded.read_existing()
        history = self._sightings.read_existing()
        if loaded_files is not None:
            entries = entries.join(
                loaded_files.filter(build_pruning_filter(entries, "name")),
                "name",
                "left_anti",
            )
        with ScratchTables(self.spark) as scratch:
            validated_files = scratch.write(validate_ticket_files(entries))
            documents = to_ticket_documents(assemble_tickets(accepted(validated_files)))
            versions, _ = run_concurrently(
                self.spark,
                lambda: scratch.write(documents.select(*VERSION_COLUMNS)),
                lambda: self.quarantine.upsert(filter_rejected_files(validated_files)),
            )
            occurrences = new_occurrences = versions.select(
                TICKET_COLUMN, *VERSION_SORT_COLUMNS
            )
            if history is not None:
                versions = versions.union(
                    self.current.read_matching(new_occurrences).select(*VERSION_COLUMNS)
                )
                batch_keys = new_occurrences.select(TICKET_COLUMN).distinct()
                prior_occurrences = lookup(
                    history.filter(
                        build_pruning_filter(new_occurrences, TICKET_COLUMN)
                    ),
                    batch_keys,
                    TICKET_COLUMN,
                    "left_semi",
                )
                occurrences = new_occurrences.union(prior_occurrences).distinct()
            self.current.upsert(build_register_rows(versions, occurrences))
            self._sightings.append(new_occurrences)
            self._loaded.append(
                accepted(validated_files).select(col("file_name").alias("name"))
            )


def pick_ticket_register_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the feed into the stored ticket register, in batches split by modification time."""
    register = TicketRegister(spark, output_dir or new_scratch_path(spark))
    for entries in split_by_time(
        Shop(spark, data_dir).export_files, "modified_at", batches
    ):
        register.merge(entries)
    return register.current.read()


def pick_ticket_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit changes in resent tickets, which the warehouse may already be picking."""
    return find_unit_changes(tickets(Shop(spark, data_dir).export_files))
