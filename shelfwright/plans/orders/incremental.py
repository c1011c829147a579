"""Incremental loading of the order documents table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from shelfwright.functions.times import DEFAULT_AS_OF, timestamp_ntz_lit
from shelfwright.plans.orders.documents import (
    DOCUMENT_COLUMNS,
    OrderTables,
    validate_headers,
    documents,
    filter_valid_headers,
    rejects,
)
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable


def changed_since(watermark: datetime) -> Column:
    """Return whether an order or document was created or updated at or after the watermark."""
    return (col("created_at") >= timestamp_ntz_lit(watermark)) | (
        col("updated_at") >= timestamp_ntz_lit(watermark)
    )


class DocumentStore:
    """Storage for order documents keyed by id, rejected orders and the load watermark.

    A document's `merge_action` records its last operation: `kept` (from the initial load),
    `inserted` or `updated`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.documents = StoredTable(spark, f"{path}/current_documents", key=["id"])
        self.rejects = StoredTable(
            spark, f"{path}/current_rejected_orders", key=["order_id"]
        )
        self._progress = StoredTable(spark, f"{path}/documents_loaded_until")

    def initialise(
        self, documents_df: DataFrame, rejects_df: DataFrame, watermark: datetime
    ) -> None:
        """Seed the store with documents and rejects covering all changes before the watermark.

        Does nothing if the store is already initialised.
        """
        if self._progress.commits():
            return
        run_concurrently(
            self.spark,
            lambda: self.documents.replace(
                documents_df.withColumn("merge_action", lit("kept"))
            ),
            lambda: self.rejects.replace(rejects_df),
        )
        self._progress.replace(
            self.spark.range(1).select(timestamp_ntz_lit(watermark).alias("time"))
        )

    def loaded_until(self) -> datetime:
        watermark_df = self._progress.read_existing()
        return datetime.min if watermark_df is None else watermark_df.first()["time"]

    def merge_changes(
        self, tables: OrderTables, as_of: datetime = DEFAULT_AS_OF
    ) -> None:
        """Upsert orders created or updated since the last run, plus late-arriving orders.

        The watermark is committed last, so an interrupted run is safe to retry. Orders timestamped
        exactly at the watermark are reread, as more may have arrived; unchanged ones aren't written.
        """
        watermark = self.loaded_until()
        # Ignore future timestamps, which would advance the watermark and make later runs skip data.
        max_change_time = F.max(
            when(col("time") <= timestamp_ntz_lit(as_of), col("time"))
        )
        with ScratchTables(self.spark) as scratch:
            changes = scratch.write(self._changes(tables.orders, watermark))
            changed_ids = changes.select("id")
            tables = tables.restricted_to(changed_ids, scratch)
            validated_headers = scratch.write(validate_headers(tables))
            upserts = self._not_yet_stored(
                documents(validated_headers, tables), watermark
            )
            upserts = upserts.join(changes.drop("time"), "id")
            ids_to_delete = changed_ids.join(
                filter_valid_headers(validated_headers), "id", "left_anti"
            )
            run_concurrently(
                self.spark,
                lambda: self.documents.upsert(upserts, delete=ids_to_delete),
                lambda: self.rejects.upsert(
                    rejects(validated_headers), delete=changed_ids.toDF("order_id")
                ),
            )
            self._progress.replace(
                changes.agg(
                    greatest(max_change_time, timestamp_ntz_lit(watermark)).alias(
                        "time"
                    )
                )
            )

    def _changes(self, orders: DataFrame, watermark: datetime) -> DataFrame:
        """Return the `id`, `time` and `merge_action` of the orders to process.

        The watermark alone would miss a late import or a late first payment, so ids are compared
        too: an order is included if it isn't quarantined and no document matches its `updated_at`.
        """
        orders = orders.select(col("entity_id").alias("id"), "created_at", "updated_at")
        stored_documents = self.documents.read_existing()
        stored_rejects = self.rejects.read_existing()
        is_new = lit(True)
        if stored_documents is not None and stored_rejects is not None:
            stored_documents = stored_documents.select(
                "id", struct("updated_at").alias("stored")
            )
            stored_rejects = stored_rejects.select(
                col("order_id").alias("id"), "reason"
            )
            is_stale = isnull("reason") & ~struct("updated_at").eqNullSafe(
                col("stored")
            )
            orders = orders.join(stored_documents, "id", "left").join(
                stored_rejects, "id", "left"
            )
            orders = orders.filter(changed_since(watermark) | is_stale)
            is_new = isnull("stored") | (
                col("created_at") >= timestamp_ntz_lit(watermark)
            )
        merge_action = (
            when(is_new, "inserted").otherwise("updated").alias("merge_action")
        )
        return orders.select(
            "id", greatest("created_at", "updated_at").alias("time"), merge_action
        )

    def _not_yet_stored(
        self, incoming_documents: DataFrame, watermark: datetime
    ) -> DataFrame:
        stored_documents = self.documents.read_existing()
        if stored_documents is None:
            return incoming_documents
        recent_documents = stored_documents.filter(changed_since(watermark))
        recent_documents = recent_documents.select(
            struct(*DOCUMENT_COLUMNS).alias("stored")
        )
        join_condition = col("id") == col("stored.id")
        has_changed = ~struct(*DOCUMENT_COLUMNS).eqNullSafe(col("stored"))
        return (
            incoming_documents.join(recent_documents, join_condition, "left")
            .filter(has_changed)
            .drop("stored")
        )


def order_documents_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert new and changed orders into the documents table. The first run is a full load."""
    store = DocumentStore(spark, output_dir or new_scratch_path(spark))
    store.merge_changes(OrderTables.of(Shop(spark, data_dir)), as_of)
    return store.documents.read()
