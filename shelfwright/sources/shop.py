"""Readers that load the input tables from Parquet using their declared schemas."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.sources import schemas
from shelfwright.sources.schemas import TableSchema


class TableSource(Protocol):
    """A source from which the shop's tables can be ingested."""

    def read_as_is(self, schema: TableSchema) -> DataFrame:
        """Read the table with its actual columns and types, for schema validation."""


@dataclass(frozen=True)
class Catalog:
    """The three tables of the entity-attribute-value product catalog."""

    entities: DataFrame
    values: DataFrame
    attributes: DataFrame


def _table(schema: TableSchema) -> property:
    return property(lambda shop: shop.read(schema), doc=f"The table `{schema.name}`.")


@dataclass(frozen=True)
class Shop:
    """A data folder that stores each table as `<name>.parquet`, either a file or a folder."""

    spark: SparkSession
    data_dir: str

    orders = _table(schemas.ORDERS)
    payments = _table(schemas.PAYMENTS)
    addresses = _table(schemas.ADDRESSES)
    items = _table(schemas.ITEMS)
    product_entities = _table(schemas.PRODUCT_ENTITIES)
    stock = _table(schemas.STOCK)
    reservations = _table(schemas.RESERVATIONS)
    api_calls = _table(schemas.API_CALLS)

    @property
    def catalog(self) -> Catalog:
        return Catalog(
            self.product_entities,
            self.read(schemas.PRODUCT_VALUES),
            self.read(schemas.ATTRIBUTES),
        )

    @property
    def deliveries(self) -> DataFrame:
        """The queue's deliveries, repartitioned for parallel decoding."""
        return repartition_small_scan(self.read(schemas.DELIVERIES))

    @property
    def export_files(self) -> DataFrame:
        """The entries of the export folder, repartitioned for parallel parsing."""
        return repartition_small_scan(self.read(schemas.EXPORT_FILES))

    @property
    def export_listing(self) -> DataFrame:
        """The entries of the export folder without their content."""
        return self.read(schemas.EXPORT_FILES).drop("content")

    def path(self, schema: TableSchema) -> str:
        return f"{self.data_dir}/{schema.name}.parquet"

    def read(self, schema: TableSchema) -> DataFrame:
        return self.spark.read.schema(schema.ddl).parquet(self.path(schema))

    def read_as_is(self, schema: TableSchema) -> DataFrame:
        return self.spark.read.parquet(self.path(schema), mergeSchema=True)

    def stream(self, schema: TableSchema, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, including late-arriving files of any age."""
        reader = self.spark.readStream.schema(schema.ddl)
        reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
        # The streaming file source accepts a single file only as a glob pattern, hence the braces.
        return reader.parquet(f"{self.data_dir}/{{{schema.name}.parquet}}")
