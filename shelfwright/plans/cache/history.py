"""Product version history (SCD Type 2), built from queue messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    next_non_null,
    range_partition,
    previous_non_null,
    row_number,
    with_running_aggregates,
)
from shelfwright.operators.spans import build_pruning_filter, split_by_time
from shelfwright.plans.cache.messages import DELIVERY_KEY, cache_writes
from shelfwright.plans.catalog.products import PRODUCT_FIELDS
from shelfwright.runtime.scratch import batch_scratch, checkpoint, new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

_OBSERVATION_ORDER = ["enqueued_at", "message_id", "delivered_at"]


def versions(observations: DataFrame) -> DataFrame:
    """Collapse each SKU's runs of unchanged content into numbered versions with validity ranges."""
    content = struct(*PRODUCT_FIELDS)
    partitioned_df = range_partition(observations, ["sku"], _OBSERVATION_ORDER)
    lagged_df = with_running_aggregates(
        partitioned_df, ["sku"], previous=previous_non_null(content)
    )
    changes = checkpoint(
        lagged_df.filter(~content.eqNullSafe(col("previous"))).drop("previous")
    )
    versioned_df = with_running_aggregates(
        changes,
        ["sku"],
        version=row_number(),
        valid_to=next_non_null(col("enqueued_at")),
    )
    return versioned_df.select(
        "sku",
        col("version").cast("int"),
        *PRODUCT_FIELDS,
        col("enqueued_at").alias("valid_from"),
        "valid_to",
    )


class ProductHistory:
    """Persisted product versions and their source observations.

    Observations are kept because a late-arriving message can split a version in two.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = StoredTable(
            spark, f"{path}/product_versions", key=["sku", "version"]
        )
        self._sightings = StoredTable(
            spark, f"{path}/product_sightings", sorted_by="sku"
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Recompute and upsert the versions of SKUs that have new observations in `deliveries`.

        Adding observations never reduces the version count, so no rows need deleting. Observations
        are written last, so an interrupted batch still looks new and is merged again on retry. They
        are stored sorted by SKU, so a batch reads only the ranges that contain its SKUs.
        """
        existing_df = self._sightings.read_existing()
        with batch_scratch(self.spark) as scratch:
            observations = cache_writes(deliveries).select(
                "sku", *_OBSERVATION_ORDER, *PRODUCT_FIELDS
            )
            affected_df = new_df = scratch.write(observations.distinct())
            if existing_df is not None:
                existing_df = existing_df.filter(build_pruning_filter(new_df, "sku"))
                new_df = scratch.write(
                    new_df.join(existing_df, DELIVERY_KEY, "left_anti").select(
                        new_df.columns
                    )
                )
                prior_df = lookup(
                    existing_df, new_df.select("sku").distinct(), "sku", "left_semi"
                )
                affected_df = new_df.unionByName(prior_df)
            self.versions.upsert(versions(affected_df))
            self._sightings.append(new_df)


def product_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Merge the queue's deliveries into the persisted product history and return all versions."""
    history = ProductHistory(spark, output_dir or new_scratch_path(spark))
    for deliveries in split_by_time(
        Shop(spark, data_dir).deliveries, "delivered_at", batches
    ):
        history.merge(deliveries)
    return history.versions.read()
